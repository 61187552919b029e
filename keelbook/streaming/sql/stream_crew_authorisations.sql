SELECT key_start AS start_date, key_end AS end_date, key_country AS country, key_cni AS cni, sailor,
       min(request_id) AS first_request_id, count(*) AS n_requests
FROM ({{_checked_crew_adds}})
WHERE fault IS NULL
GROUP BY ALL
