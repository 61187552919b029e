SELECT 'longest_duration' AS section, skipper AS subject, reservation_start_date AS start_date,
       reservation_end_date AS end_date, boat_country AS country, cni, total_duration
FROM ({{longest_total_trip_duration}})
UNION ALL BY NAME (
    SELECT 'most_boats' AS section, country AS subject FROM ({{countries_with_most_boats}})
    UNION ALL SELECT 'two_certificates', sailor FROM ({{sailors_with_min_certificates}})
    UNION ALL SELECT 'all_locations', email FROM ({{skippers_covering_all_locations}})
    UNION ALL SELECT 'most_tripless', sailor FROM ({{sailors_with_most_tripless_reservations}})
)
