WITH {{_keyed_records}}
SELECT table_name, row_key, count(*) AS n_rows
FROM (
    SELECT 'locations' AS table_name, row_key FROM keyed_locations
    UNION ALL SELECT 'sailors', row_key FROM keyed_sailors
    UNION ALL SELECT 'boats', row_key FROM keyed_boats
    UNION ALL SELECT 'certificates', row_key FROM keyed_certificates
    UNION ALL SELECT 'reservations', row_key FROM keyed_reservations
    UNION ALL SELECT 'crew', row_key FROM keyed_crew
    UNION ALL SELECT 'trips', row_key FROM keyed_trips
)
GROUP BY ALL
HAVING count(*) > 1
