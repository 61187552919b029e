WITH daily AS (
    SELECT sailor, start_date + n::INT AS day, count(*) AS booked, count(*) FILTER (n = 0) AS begun
    FROM (SELECT *, unnest(range(end_date - start_date + 1)) AS n FROM ({{_crew}}))
    GROUP BY ALL
)
SELECT sailor, sum(begun)::BIGINT AS n_reservations, max(booked) AS peak,
       first(day ORDER BY booked DESC, day) AS first_peak_date
FROM daily
GROUP BY sailor
