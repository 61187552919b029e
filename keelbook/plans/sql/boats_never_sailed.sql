SELECT DISTINCT country, cni, boat_name AS name
FROM boats
ANTI JOIN (
    FROM reservations JOIN ({{_trips}}) USING (start_date, end_date, country, cni)
) USING (country, cni)
