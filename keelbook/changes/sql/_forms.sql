WITH stripped AS (
    SELECT DISTINCT request_id, submitted_at, page, regexp_replace(
        coalesce(COLUMNS(* EXCLUDE (request_id, submitted_at, page)), ''), {{_padding}}, '', 'g'
    )
    FROM form_requests
), pieces AS (
    SELECT * REPLACE (lower(form_action) AS form_action, lower(stype) AS stype),
           [regexp_replace(p, {{_padding}}, '', 'g') FOR p IN split(rkey, '||')] AS r,
           [regexp_replace(p, {{_padding}}, '', 'g') FOR p IN split(from_loc, '||')] AS origin,
           [regexp_replace(p, {{_padding}}, '', 'g') FOR p IN split(to_loc, '||')] AS destination,
           nullif(strpos(boat_key, '||'), 0) AS cut
    FROM stripped
), keyed AS (
    SELECT *, len(r) = 4 AND NOT list_contains(r, '') AS has_key,
           if(has_key, r[1], NULL) AS key_start, r[2] AS key_end, r[3] AS key_country,
           r[4] AS key_cni,
           start_date AS start_day, end_date AS end_day, takeoff AS takeoff_day,
           left(boat_key, cut - 1) AS boat_country, substr(boat_key, cut + 2) AS boat_cni
    FROM pieces
)
SELECT * EXCLUDE (key_start, key_end, start_day, end_day, takeoff_day), try_cast(regexp_extract(
    regexp_replace(COLUMNS('key_start|key_end|_day$'), '^0000-', ''), '^\d{4}-\d\d-\d\d$'
) AS DATE)
FROM keyed
