SELECT start_date, end_date, country, cni, boat_name, responsible, firstname, surname,
       firstname || ' ' || surname AS responsible_name,
       concat_ws('||', start_date, end_date, country, cni) AS rkey,
       format('{} → {} | {} ({},{}) | responsible: {} {}',
              start_date, end_date, boat_name, country, cni, firstname, surname) AS label,
       row_number() OVER (ORDER BY start_date DESC, end_date DESC, country, cni) AS row_no
FROM (
    SELECT DISTINCT *
    FROM reservations JOIN boats USING (country, cni) JOIN sailors ON email = responsible
)
