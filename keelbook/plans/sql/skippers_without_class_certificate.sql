SELECT DISTINCT firstname || ' ' || surname AS full_name
FROM ({{_trips}})
JOIN reservations USING (start_date, end_date, country, cni)
JOIN boats b USING (country, cni)
JOIN sailors ON email = skipper
WHERE NOT EXISTS (FROM certificates c WHERE c.sailor = skipper AND c.boat_class = b.boat_class)
