WITH reserved AS (
    SELECT DISTINCT country, cni, start_date + unnest(range(end_date - start_date + 1))::INT AS day
    FROM reservations
), sailed AS (
    SELECT DISTINCT country, cni, takeoff + unnest(range(arrival - takeoff + 1))::INT AS day
    FROM ({{_trips}})
)
SELECT country, cni, year(day)::INT AS calendar_year, count(reserved.day) AS reserved_days,
       count(sailed.day) AS sailed_days, count(*) - count(sailed.day) AS idle_days
FROM reserved FULL JOIN sailed USING (country, cni, day)
WHERE (country, cni) IN (SELECT (country, cni) FROM boats)
GROUP BY ALL
