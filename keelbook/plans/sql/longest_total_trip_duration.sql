WITH totals AS (
    SELECT skipper, reservation_start_date, reservation_end_date, boat_country, cni,
           sum(date_diff('day', takeoff, arrival))::BIGINT AS total_duration
    FROM (SELECT DISTINCT * FROM trips WHERE skipper IS NOT NULL AND arrival IS NOT NULL)
    GROUP BY ALL
)
SELECT * FROM totals QUALIFY rank() OVER (ORDER BY total_duration DESC) = 1
