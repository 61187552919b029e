SELECT * EXCLUDE (trip_id) FROM ({{_described_trips}})
