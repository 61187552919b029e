SELECT country_name_origin, country_name_dest, cni_boat, trip_start_date
FROM ({{_described_trips}})
