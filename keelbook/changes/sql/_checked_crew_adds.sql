SELECT *, CASE
    WHEN NOT has_key THEN 'bad_key'
    WHEN sailor = '' THEN 'missing_field'
    WHEN key_start IS NULL OR key_end IS NULL OR length(key_country) > 70 OR length(key_cni) > 17
        OR length(sailor) > 50 THEN 'bad_value'
    WHEN (key_start, key_end, key_country, key_cni, sailor)
        IN (SELECT (start_date, end_date, boat_country, cni, sailor) FROM crew) THEN 'duplicate'
    WHEN (key_start, key_end, key_country, key_cni)
        NOT IN (SELECT (start_date, end_date, country, cni) FROM reservations)
        THEN 'unknown_reservation'
    WHEN sailor NOT IN (SELECT email FROM sailors) THEN 'unknown_sailor'
END AS fault
FROM ({{_forms}})
WHERE page = 'authorised' AND form_action = 'add'
