WITH ports AS (
    SELECT *, count(*) OVER (PARTITION BY country_name) AS n_locations
    FROM (SELECT DISTINCT * FROM locations WHERE country_name IS NOT NULL)
)
SELECT skipper, country_name, count(*) AS n_visited, n_locations,
       count(*) = n_locations AS is_complete
FROM ({{_visits}}) JOIN ports USING (latitude, longitude)
WHERE skipper IN (SELECT email FROM sailors)
GROUP BY skipper, country_name, n_locations
