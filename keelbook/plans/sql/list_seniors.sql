SELECT email, firstname, surname, format('{} {} <{}>', firstname, surname, email) AS label,
       row_number() OVER (ORDER BY surname NULLS LAST, firstname NULLS LAST, email) AS row_no
FROM (SELECT DISTINCT * FROM sailors WHERE list_contains(subtypes, 'Senior'))
