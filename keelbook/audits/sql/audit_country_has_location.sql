SELECT country_name, count(DISTINCT cni) AS n_boats
FROM countries ANTI JOIN locations USING (country_name) JOIN boats ON country = country_name
GROUP BY ALL
