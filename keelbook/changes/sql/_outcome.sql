request_id,
CASE WHEN reason IS NULL THEN 'ok' WHEN reason = 'not_found' THEN 'warn' ELSE 'err' END AS kind,
reason
