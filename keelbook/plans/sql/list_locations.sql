SELECT latitude, longitude, location_name AS name, country_name,
       concat_ws('||', latitude, longitude) AS location_key,
       format('{} ({}) [{}, {}]', location_name, country_name, latitude::TEXT, longitude::TEXT)
           AS label,
       row_number() OVER (
           ORDER BY country_name NULLS LAST, location_name NULLS LAST, latitude, longitude
       ) AS row_no
FROM (SELECT DISTINCT * FROM locations)
