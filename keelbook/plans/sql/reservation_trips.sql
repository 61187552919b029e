WITH ports AS (SELECT DISTINCT * FROM locations)
SELECT trip_id, start_date, end_date, country, cni, takeoff, arrival, insurance, skipper,
       firstname, surname,
       o.location_name AS from_name, o.country_name AS from_country, from_latitude, from_longitude,
       d.location_name AS to_name, d.country_name AS to_country, to_latitude, to_longitude,
       row_number() OVER (
           PARTITION BY start_date, end_date, country, cni
           ORDER BY takeoff DESC, arrival DESC NULLS FIRST, skipper, trip_id
       ) AS row_no
FROM ({{_trips}})
SEMI JOIN reservations USING (start_date, end_date, country, cni)
JOIN (SELECT DISTINCT * FROM sailors) ON email = skipper
JOIN ports o ON o.latitude = from_latitude AND o.longitude = from_longitude
JOIN ports d ON d.latitude = to_latitude AND d.longitude = to_longitude
