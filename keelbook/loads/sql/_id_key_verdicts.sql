country AS (
    SELECT *, length(country_name) <= 70 AND length(iso_code) <= 3 AND length(flag) <= 200
        AND count(*) OVER (PARTITION BY iso_code) = 1
            AND count(*) OVER (PARTITION BY flag) = 1 AS ok
    FROM countries
), class AS (
    SELECT *, length(class_name) <= 30 AND max_length > 0 AS ok FROM boat_classes
), boat AS (
    SELECT *, length(cni) <= 40 AND length(boat_name) <= 80
        AND coalesce(length(picture_url), 0) <= 300
        AND boat_length > 0 AND year_of_registr >= 1900 AND count(*) OVER (PARTITION BY cni) = 1
        AND country IN (SELECT country_name FROM country WHERE ok)
        AND boat_class IN (SELECT class_name FROM class WHERE ok) AS ok
    FROM (SELECT DISTINCT * FROM boats)
), person AS (
    SELECT DISTINCT *, length(email) <= 254 AND length(firstname) <= 80 AND length(surname) <= 80
        AND len(list_intersect(subtypes, ['Junior', 'Senior'])) = 1 AS ok
    FROM sailors
), port AS (
    SELECT DISTINCT *, length(location_name) <= 80
        AND country_name IN (SELECT country_name FROM country WHERE ok) AS ok
    FROM locations
), water AS (
    SELECT *, length(jurisdiction_name) <= 80 AND length(jurisdiction_type) <= 30
        AND (country_name IS NULL OR country_name IN (SELECT country_name
            FROM country WHERE ok)) AS ok
    FROM jurisdictions
), reservation AS (
    SELECT DISTINCT *, end_date >= start_date
        AND (country, cni) IN (SELECT (country, cni) FROM boat WHERE ok) AS ok
    FROM reservations
), booked AS (
    SELECT (start_date, end_date, country, cni) FROM reservation WHERE ok
), member AS (
    SELECT *, is_responsible IS NOT NULL AND sailor IN (SELECT email FROM person WHERE ok)
        AND (start_date, end_date, country, cni) IN (FROM booked) AS ok
    FROM ({{_crew}})
), trip AS (
    SELECT *, arrival >= takeoff AND length(insurance) <= 60
        AND (start_date, end_date, country, cni) IN (FROM booked)
        AND skipper IN (SELECT email FROM person WHERE ok)
        AND EXISTS (FROM port WHERE ok AND latitude = from_latitude AND longitude = from_longitude)
        AND EXISTS (FROM port WHERE ok AND latitude = to_latitude
            AND longitude = to_longitude) AS ok
    FROM ({{_trips}})
), crossing AS (
    SELECT is_owned AND code IN (SELECT jurisdiction_code FROM water WHERE ok) AS ok
    FROM (SELECT ok AS is_owned, unnest(crosses) AS code FROM trip)
), certificate AS (
    SELECT DISTINCT *, expiry_date > issue_date AND sailor IN (SELECT email FROM person WHERE ok)
        AND boat_class IN (SELECT class_name FROM class WHERE ok) AS ok
    FROM certificates
), scope AS (
    SELECT is_owned AND code IN (SELECT jurisdiction_code FROM water WHERE ok) AS ok
    FROM (SELECT DISTINCT certificate_id, ok AS is_owned, unnest(valid_in) AS code FROM certificate)
)
