SELECT start_date, end_date, country, cni, responsible, count(DISTINCT trip_id) AS n_trips,
       min(takeoff) AS first_takeoff, max(arrival) AS last_arrival
FROM reservations LEFT JOIN ({{_trips}}) USING (start_date, end_date, country, cni)
GROUP BY ALL
