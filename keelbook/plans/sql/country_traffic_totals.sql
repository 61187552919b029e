SELECT CASE grouping(country_name_origin, country_name_dest)
           WHEN 0 THEN 'pair' WHEN 1 THEN 'origin' WHEN 2 THEN 'destination' ELSE 'all'
       END AS level,
       country_name_origin, country_name_dest,
       count(*) AS n_trips,
       count(DISTINCT (country_name_boat, cni_boat)) AS n_boats,
       count(*) FILTER (country_name_boat NOT IN (country_name_origin, country_name_dest))
           AS n_foreign_flag
FROM ({{_described_trips}})
GROUP BY CUBE (country_name_origin, country_name_dest)
HAVING count(*) > 0
