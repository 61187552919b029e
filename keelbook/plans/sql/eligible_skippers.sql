SELECT * EXCLUDE (sailor_type) FROM ({{reservation_crew}})
