SELECT DISTINCT start_date, end_date, country, cni, sailor, c.sailor IS NOT NULL AS is_authorised
FROM (
    SELECT key_start AS start_date, key_end AS end_date, key_country AS country, key_cni AS cni,
           skipper AS sailor
    FROM ({{_forms}})
    WHERE page = 'trips' AND skipper != '' AND key_start IS NOT NULL AND key_end IS NOT NULL
)
LEFT JOIN ({{_crew}}) c USING (start_date, end_date, country, cni, sailor)
