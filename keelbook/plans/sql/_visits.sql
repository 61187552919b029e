SELECT skipper, from_latitude AS latitude, from_longitude AS longitude FROM trips
UNION
SELECT skipper, to_latitude, to_longitude FROM trips
