SELECT a.trip_id AS first_trip_id, b.trip_id AS second_trip_id, start_date, end_date, country, cni,
       a.takeoff AS first_takeoff, a.arrival AS first_arrival,
       b.takeoff AS second_takeoff, b.arrival AS second_arrival
FROM ({{_trips}}) a JOIN ({{_trips}}) b USING (start_date, end_date, country, cni)
WHERE a.takeoff < b.takeoff AND a.takeoff < b.arrival AND b.takeoff < a.arrival
