SELECT date_trunc('hour', submitted_at) AS hour_start, page,
       count(DISTINCT request_id) FILTER (status = 'ignored') AS n_views,
       count(DISTINCT request_id) FILTER (status = 'routed') AS n_changes,
       count(DISTINCT request_id) FILTER (status = 'err') AS n_unknown
FROM form_requests JOIN ({{clean_and_route_requests}}) USING (request_id)
GROUP BY ALL
