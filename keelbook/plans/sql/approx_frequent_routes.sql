WITH routes AS (
    SELECT from_latitude, from_longitude, to_latitude, to_longitude, count(*) AS n_trips
    FROM ({{_trips}})
    WHERE from_latitude + from_longitude + to_latitude + to_longitude IS NOT NULL
    GROUP BY ALL
)
SELECT * FROM routes QUALIFY 1000 * n_trips >= sum(n_trips) OVER ()
