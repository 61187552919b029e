SELECT DISTINCT boat_name AS name
FROM ({{_trips}})
JOIN reservations USING (start_date, end_date, country, cni)
JOIN boats USING (country, cni)
