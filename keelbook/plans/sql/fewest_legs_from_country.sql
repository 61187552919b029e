WITH RECURSIVE reached(latitude, longitude, n_legs) USING KEY (latitude, longitude) AS (
    SELECT DISTINCT latitude, longitude, 0 FROM locations WHERE country_name = 'Portugal'
    UNION ALL
    SELECT DISTINCT l.latitude, l.longitude, r.n_legs + 1
    FROM reached r
    JOIN trips ON from_latitude = r.latitude AND from_longitude = r.longitude
    JOIN locations l ON l.latitude = to_latitude AND l.longitude = to_longitude
    ANTI JOIN recurring.reached seen ON seen.latitude = l.latitude AND seen.longitude = l.longitude
)
SELECT DISTINCT latitude, longitude, n_legs
FROM locations LEFT JOIN reached USING (latitude, longitude)
