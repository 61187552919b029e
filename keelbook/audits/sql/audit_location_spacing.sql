WITH points AS (SELECT DISTINCT latitude, longitude FROM locations)
SELECT lat1 AS first_latitude, lon1 AS first_longitude, lat2 AS second_latitude,
       lon2 AS second_longitude, 1000 * {{_kilometres}} AS metres
FROM points a(lat1, lon1) JOIN points b(lat2, lon2) ON (lat1, lon1) < (lat2, lon2)
WHERE metres < 1852
