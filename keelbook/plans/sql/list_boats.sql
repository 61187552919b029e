SELECT country, cni, boat_name AS name, format('{}||{}', country, cni) AS boat_key,
       format('{} ({}, {})', boat_name, country, cni) AS label,
       row_number() OVER (ORDER BY country, cni) AS row_no
FROM (SELECT DISTINCT * FROM boats)
