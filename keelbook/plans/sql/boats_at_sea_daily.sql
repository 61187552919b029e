SELECT country AS boat_country, sea_date, count(DISTINCT cni) AS n_boats,
       count(*) FILTER (takeoff = sea_date) AS n_takeoffs,
       count(*) FILTER (arrival = sea_date) AS n_arrivals
FROM (SELECT *, takeoff + unnest(range(arrival - takeoff + 1))::INT AS sea_date FROM ({{_trips}}))
GROUP BY ALL
