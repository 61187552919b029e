SELECT start_date, end_date, country, cni, sailor, firstname, surname,
       {{_sailor_type}} AS sailor_type,
       row_number() OVER (
           PARTITION BY start_date, end_date, country, cni
           ORDER BY surname NULLS LAST, firstname NULLS LAST, email
       ) AS row_no
FROM ({{_crew}})
SEMI JOIN reservations USING (start_date, end_date, country, cni)
JOIN (SELECT DISTINCT * FROM sailors) ON email = sailor
