SELECT a.trip_id AS low_trip_id, b.trip_id AS high_trip_id, start_date, end_date, country, cni,
       if(a.takeoff = b.takeoff, 'same_takeoff', 'overlap') AS alert
FROM ({{_trips}}) a JOIN ({{_trips}}) b USING (start_date, end_date, country, cni)
WHERE a.trip_id < b.trip_id
  AND (a.takeoff = b.takeoff OR a.takeoff < b.arrival AND b.takeoff < a.arrival)
