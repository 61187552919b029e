SELECT country
FROM boats
GROUP BY country
QUALIFY rank() OVER (ORDER BY count(DISTINCT cni) DESC) = 1
