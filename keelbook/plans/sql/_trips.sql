SELECT DISTINCT * RENAME (
    reservation_start_date AS start_date, reservation_end_date AS end_date, boat_country AS country
)
FROM trips
