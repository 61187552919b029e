WITH chosen AS ({{latest_reservation}})
SELECT chosen.*, email, firstname, surname,
       row_number() OVER (ORDER BY surname NULLS LAST, firstname NULLS LAST, email) AS row_no
FROM chosen
JOIN (SELECT DISTINCT * FROM sailors) ON email NOT IN (
    SELECT sailor FROM ({{_crew}}) JOIN chosen USING (start_date, end_date, country, cni)
)
