SELECT start_date, end_date, NULL::BIGINT AS inserted_by FROM reservations
UNION
SELECT start_day, end_day, min(request_id)
FROM ({{_forms}})
WHERE page = 'reservations' AND form_action = 'create' AND start_day <= end_day
  AND (start_day, end_day) NOT IN (SELECT (start_date, end_date) FROM reservations)
GROUP BY ALL
