SELECT trip_id, start_date, end_date, country, cni, takeoff, arrival,
       takeoff < start_date AS starts_early, coalesce(arrival > end_date, false) AS ends_late
FROM ({{_trips}}) SEMI JOIN reservations USING (start_date, end_date, country, cni)
WHERE starts_early OR ends_late
