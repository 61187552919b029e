SELECT jurisdiction_code, if(country_name IS NULL, 'lacks_country', 'has_country') AS problem
FROM jurisdictions
WHERE (jurisdiction_type = 'International Waters') != (country_name IS NULL)
