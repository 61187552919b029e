SELECT trip_id, skipper, b.boat_class, arrival, max(expiry_date::DATE) AS last_expiry
FROM ({{_trips}})
JOIN boats b USING (country, cni)
JOIN certificates c ON sailor = skipper AND c.boat_class = b.boat_class
    AND issue_date::DATE <= takeoff
GROUP BY ALL
HAVING last_expiry < any_value(arrival)
