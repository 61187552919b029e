SELECT DISTINCT trip_id, sequence_no::INT AS sequence_no, jurisdiction_code, skipper
FROM (
    SELECT *, unnest(crosses) AS jurisdiction_code, generate_subscripts(crosses, 1) AS sequence_no
    FROM ({{_trips}})
)
LEFT JOIN boats b USING (country, cni)
WHERE NOT EXISTS (
    FROM certificates c
    WHERE sailor = skipper AND c.boat_class = b.boat_class
      AND list_contains(valid_in, jurisdiction_code)
      AND issue_date::DATE <= takeoff AND expiry_date::DATE >= arrival
)
