WITH steps AS (
    SELECT trip_id, country, cni, lag(trip_id) OVER boat AS previous_trip_id,
           lag(to_latitude) OVER boat AS lat1, lag(to_longitude) OVER boat AS lon1,
           from_latitude AS lat2, from_longitude AS lon2
    FROM ({{_trips}})
    WINDOW boat AS (PARTITION BY country, cni ORDER BY takeoff, trip_id)
)
SELECT trip_id, previous_trip_id, country AS boat_country, cni, {{_kilometres}} AS gap_km
FROM steps
WHERE abs(lat1 - lat2) + abs(lon1 - lon2) > 0
