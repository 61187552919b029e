country AS (
    SELECT *, length(country_name) <= 70 AND length(iso_code) <= 3 AND length(flag) <= 100
        AND count(*) OVER (PARTITION BY iso_code) = 1 AS ok
    FROM countries
), class AS (
    SELECT *, length(class_name) <= 50 AND max_length IS NOT NULL AS ok FROM boat_classes
), port AS (
    SELECT DISTINCT *, length(location_name) <= 80
        AND country_name IN (SELECT country_name FROM country WHERE ok) AS ok
    FROM locations
), person AS (
    SELECT DISTINCT *, length(email) <= 100 AND length(firstname) <= 60 AND length(surname) <= 60
        AND len(list_intersect(subtypes, ['Junior', 'Senior'])) = 1 AS ok
    FROM sailors
), certificate AS (
    SELECT *, expiry_date IS NOT NULL AND count(*) OVER (PARTITION BY sailor, issue_date) = 1
        AND sailor IN (SELECT email FROM person WHERE ok)
        AND boat_class IN (SELECT class_name FROM class WHERE ok) AS ok
    FROM (SELECT DISTINCT * FROM certificates)
), scope AS (
    SELECT is_owned AND entry.max_length IS NOT NULL
        AND count(*) OVER (PARTITION BY certificate_id, entry.country_name) = 1
        AND entry.country_name IN (SELECT country_name FROM country WHERE ok) AS ok
    FROM (SELECT DISTINCT certificate_id, ok AS is_owned, unnest(valid_for) AS entry
        FROM certificate)
    WHERE entry IS NOT NULL
), boat AS (
    SELECT DISTINCT *, length(cni) <= 17 AND length(boat_name) <= 30 AND length(boat_class) <= 20
        AND boat_length IS NOT NULL AND year_of_registr IS NOT NULL
        AND country IN (SELECT country_name FROM country WHERE ok)
        AND boat_class IN (SELECT class_name FROM class WHERE ok) AS ok
    FROM boats
), reservation AS (
    SELECT DISTINCT *, length(responsible) <= 50
        AND (country, cni) IN (SELECT (country, cni) FROM boat WHERE ok)
        AND responsible IN (SELECT email FROM person WHERE ok AND list_contains(subtypes, 'Senior'))
        AS ok
    FROM reservations
), booked AS (
    SELECT (start_date, end_date, country, cni) FROM reservation WHERE ok
), member AS (
    SELECT *, length(sailor) <= 50 AND sailor IN (SELECT email FROM person WHERE ok)
        AND (start_date, end_date, country, cni) IN (FROM booked) AS ok
    FROM ({{_crew}})
), trip AS (
    SELECT *, arrival IS NOT NULL AND length(insurance) <= 50 AND length(skipper) <= 50
        AND takeoff >= start_date
        AND count(*) OVER (PARTITION BY start_date, end_date, country, cni, takeoff) = 1
        AND trip_id NOT IN (SELECT unnest([first_trip_id, second_trip_id])
            FROM ({{audit_trip_overlap}}))
        AND (start_date, end_date, country, cni) IN (FROM booked)
        AND skipper IN (SELECT email FROM person WHERE ok)
        AND EXISTS (FROM port WHERE ok AND latitude = from_latitude AND longitude = from_longitude)
        AND EXISTS (FROM port WHERE ok AND latitude = to_latitude
            AND longitude = to_longitude) AS ok
    FROM ({{_trips}})
)
