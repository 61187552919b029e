WITH cover AS (
    SELECT sailor, boat_class, issue_date::DATE AS first_day, expiry_date::DATE AS last_day
    FROM certificates
    WHERE expiry_date > issue_date
), lapses AS (
    SELECT sailor, boat_class, a.last_day + 1 AS lapse_start, min(b.first_day) - 1 AS lapse_end
    FROM cover a JOIN cover b USING (sailor, boat_class)
    WHERE b.last_day > a.last_day
    GROUP BY ALL
)
SELECT *, (
    SELECT count(DISTINCT trip_id)
    FROM ({{_trips}}) JOIN boats b USING (country, cni)
    WHERE skipper = l.sailor AND b.boat_class = l.boat_class
      AND takeoff BETWEEN lapse_start AND lapse_end
) AS n_trips
FROM lapses l
WHERE lapse_start <= lapse_end
