SELECT * FROM (
    SELECT 'countries' AS table_name, 'iso_code' AS rule, country_name AS row_key,
           count(iso_code) OVER (PARTITION BY iso_code) AS n_sharing
    FROM countries
    UNION ALL
    SELECT 'countries', 'flag', country_name, count(flag) OVER (PARTITION BY flag) FROM countries
    UNION ALL
    SELECT 'certificates', 'sailor_issue_date', certificate_id::TEXT,
           count(*) OVER (PARTITION BY sailor, issue_date)
    FROM (SELECT DISTINCT * FROM certificates)
    UNION ALL
    SELECT 'trips', 'reservation_takeoff', trip_id::TEXT,
           count(*) OVER (PARTITION BY start_date, end_date, country, cni, takeoff)
    FROM ({{_trips}})
)
WHERE n_sharing > 1
