WITH {{_id_key_verdicts}},
moved_certificates AS (
    SELECT * EXCLUDE ok REPLACE ((
        SELECT list(DISTINCT {'country_name': w.country_name, 'max_length': k.max_length})
        FROM water w, class k
        WHERE w.ok AND w.country_name IS NOT NULL AND k.class_name = c.boat_class
            AND list_contains(c.valid_in, w.jurisdiction_code)
    ) AS valid_for)
    FROM certificate c WHERE ok
), moved_reservations AS (
    SELECT * EXCLUDE ok REPLACE ((
        SELECT if(count(*) = 1, min(m.sailor), NULL) FROM member m
        WHERE m.ok AND m.is_responsible AND m.start_date = r.start_date AND m.end_date = r.end_date
            AND m.country = r.country AND m.cni = r.cni
    ) AS responsible)
    FROM reservation r WHERE ok
)
FROM (
    WITH {{_loaded_records}}
    FROM (
        WITH boat_classes AS (SELECT * EXCLUDE ok FROM class WHERE ok),
            certificates AS (FROM moved_certificates),
            reservations AS (FROM moved_reservations)
        FROM ({{rebuild_natural_key_model}})
    )
)
