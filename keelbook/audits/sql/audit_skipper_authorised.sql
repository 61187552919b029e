SELECT trip_id, start_date, end_date, country, cni, takeoff, skipper
FROM ({{_trips}})
ANTI JOIN (SELECT *, sailor AS skipper FROM ({{_crew}}))
    USING (start_date, end_date, country, cni, skipper)
