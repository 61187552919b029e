SELECT email, firstname, surname, {{_sailor_type}} AS sailor_type,
       row_number() OVER (ORDER BY surname NULLS LAST, firstname NULLS LAST, email) AS row_no
FROM (SELECT DISTINCT * FROM sailors)
