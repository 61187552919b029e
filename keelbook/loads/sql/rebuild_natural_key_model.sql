WITH {{_natural_key_verdicts}}
SELECT 'country' AS table_name, {{_tally}} FROM country
UNION ALL SELECT 'location', {{_tally}} FROM port
UNION ALL SELECT 'sailor', {{_tally}} FROM person
UNION ALL SELECT 'junior', {{_tally}} FROM person WHERE list_contains(subtypes, 'Junior')
UNION ALL SELECT 'senior', {{_tally}} FROM person WHERE list_contains(subtypes, 'Senior')
UNION ALL SELECT 'boat_class', {{_tally}} FROM class
UNION ALL SELECT 'sailing_certificate', {{_tally}} FROM certificate
UNION ALL SELECT 'valid_for', {{_tally}} FROM scope
UNION ALL SELECT 'boat', {{_tally}} FROM boat
UNION ALL SELECT 'date_interval', count(DISTINCT (start_date, end_date)), 0
    FROM reservation WHERE ok
UNION ALL SELECT 'reservation', {{_tally}} FROM reservation
UNION ALL SELECT 'authorised', {{_tally}} FROM member
UNION ALL SELECT 'trip', {{_tally}} FROM trip
