WITH {{_keyed_records}}
SELECT 'reservations' AS table_name, 'has_crew' AS rule, row_key
FROM keyed_reservations ANTI JOIN ({{_crew}}) USING (start_date, end_date, country, cni)
UNION
SELECT 'certificates', 'has_scope', row_key FROM keyed_certificates
WHERE coalesce(list_count(valid_for), 0) = 0
UNION
SELECT 'trips', 'has_crossing', row_key FROM keyed_trips WHERE coalesce(list_count(crosses), 0) = 0
