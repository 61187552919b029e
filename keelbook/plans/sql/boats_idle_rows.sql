SELECT boat_name AS name
FROM (SELECT DISTINCT * FROM boats)
LEFT JOIN (SELECT DISTINCT * FROM reservations) USING (country, cni)
ANTI JOIN ({{_trips}}) USING (start_date, end_date, country, cni)
