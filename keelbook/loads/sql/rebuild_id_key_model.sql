WITH {{_id_key_verdicts}}
SELECT 'country' AS table_name, {{_tally}} FROM country
UNION ALL SELECT 'boat_class', {{_tally}} FROM class
UNION ALL SELECT 'boat', {{_tally}} FROM boat
UNION ALL SELECT 'sailor', {{_tally}} FROM person
UNION ALL SELECT 'location', {{_tally}} FROM port
UNION ALL SELECT 'jurisdiction', {{_tally}} FROM water
UNION ALL SELECT 'reservation', {{_tally}} FROM reservation
UNION ALL SELECT 'participates', {{_tally}} FROM member
UNION ALL SELECT 'trip', {{_tally}} FROM trip
UNION ALL SELECT 'crosses', {{_tally}} FROM crossing
UNION ALL SELECT 'certificate', {{_tally}} FROM certificate
UNION ALL SELECT 'valid_in', {{_tally}} FROM scope
