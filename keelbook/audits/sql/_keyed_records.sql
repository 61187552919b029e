keyed_countries AS (SELECT *, country_name AS row_key FROM countries),
keyed_boat_classes AS (SELECT *, class_name AS row_key FROM boat_classes),
keyed_jurisdictions AS (SELECT *, jurisdiction_code AS row_key FROM jurisdictions),
keyed_locations AS (SELECT *, concat_ws('||', latitude, longitude) AS row_key FROM locations),
keyed_sailors AS (SELECT *, email AS row_key FROM sailors),
keyed_boats AS (SELECT *, concat_ws('||', country, cni) AS row_key FROM boats),
keyed_certificates AS (SELECT *, certificate_id::TEXT AS row_key FROM certificates),
keyed_reservations AS (
    SELECT *, concat_ws('||', start_date, end_date, country, cni) AS row_key FROM reservations
),
keyed_crew AS (
    SELECT *, concat_ws('||', start_date, end_date, boat_country, cni, sailor) AS row_key FROM crew
),
keyed_trips AS (SELECT *, trip_id::TEXT AS row_key FROM trips)
