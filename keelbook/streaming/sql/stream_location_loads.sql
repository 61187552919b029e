SELECT DISTINCT ON (latitude, longitude) *
FROM (
    SELECT latitude, longitude, location_name, country_name, NULL::BIGINT AS load_id FROM locations
    UNION ALL
    SELECT sent['latitude']::DECIMAL(8, 6), sent['longitude']::DECIMAL(9, 6), sent['location_name'],
           sent['country_name'], load_id
    FROM ({{_checked_load_rows}})
    WHERE target_table = 'locations' AND reason IS NULL
)
ORDER BY load_id NULLS FIRST
