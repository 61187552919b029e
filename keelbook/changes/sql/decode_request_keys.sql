WITH forms AS (SELECT DISTINCT f.*, raw
    FROM ({{_forms}}) f JOIN form_requests raw USING (request_id))
SELECT request_id, field, is_valid, if(is_valid, pieces, NULL) AS pieces
FROM (
    SELECT request_id, 'rkey' AS field, has_key AS is_valid, r AS pieces
    FROM forms WHERE raw.rkey IS NOT NULL
    UNION ALL
    SELECT request_id, 'boat_key', cut IS NOT NULL, [boat_country, boat_cni]
    FROM forms WHERE raw.boat_key IS NOT NULL
    UNION ALL
    SELECT request_id, 'from_loc', len(origin) = 2 AND NOT list_contains(origin, ''), origin
    FROM forms WHERE raw.from_loc IS NOT NULL
    UNION ALL
    SELECT request_id, 'to_loc', len(destination) = 2 AND NOT list_contains(destination, ''),
           destination
    FROM forms WHERE raw.to_loc IS NOT NULL
)
