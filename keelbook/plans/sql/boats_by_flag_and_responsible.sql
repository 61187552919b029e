SELECT DISTINCT boat_name AS name
FROM ({{_crew}})
JOIN reservations USING (start_date, end_date, country, cni)
JOIN boats USING (country, cni)
WHERE is_responsible
  AND country IN (SELECT country_name FROM countries WHERE iso_code = 'PRT')
  AND sailor IN (SELECT email FROM sailors WHERE ends_with(surname, 'Santos'))
