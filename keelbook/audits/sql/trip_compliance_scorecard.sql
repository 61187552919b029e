WITH tested AS (
    SELECT country, takeoff,
           trip_id IN (SELECT trip_id FROM ({{audit_skipper_authorised}})) AS unauthorised,
           coalesce(takeoff < start_date OR arrival > end_date, false) AS outside,
           trip_id IN (
               SELECT unnest([first_trip_id, second_trip_id]) FROM ({{audit_trip_overlap}})
           ) AS overlapping,
           NOT EXISTS (
               FROM certificates c
               WHERE sailor = skipper AND c.boat_class = b.boat_class
                 AND issue_date::DATE <= takeoff AND expiry_date::DATE >= arrival
           ) AS uncertified
    FROM ({{_trips}}) LEFT JOIN (SELECT DISTINCT * FROM boats) b USING (country, cni)
)
SELECT country AS boat_country, date_trunc('month', takeoff)::DATE AS takeoff_month,
       count(*) AS n_trips,
       count(*) FILTER (unauthorised) AS n_unauthorised,
       count(*) FILTER (outside) AS n_outside,
       count(*) FILTER (overlapping) AS n_overlapping,
       count(*) FILTER (uncertified) AS n_uncertified,
       count(*) FILTER (NOT (unauthorised OR outside OR overlapping OR uncertified)) AS n_clean
FROM tested
GROUP BY ALL
