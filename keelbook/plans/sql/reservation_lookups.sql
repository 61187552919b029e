SELECT request_id, start_date, end_date, country, cni, responsible, firstname, surname,
       count(sailor) AS n_authorised
FROM (
    SELECT request_id, key_start AS start_date, key_end AS end_date, key_country AS country,
           key_cni AS cni
    FROM ({{_forms}})
    WHERE page = 'authorised' AND form_action = '' AND key_start IS NOT NULL AND key_end IS NOT NULL
)
LEFT JOIN ({{reservation_responsible}}) USING (start_date, end_date, country, cni)
LEFT JOIN ({{_crew}}) USING (start_date, end_date, country, cni)
GROUP BY ALL
