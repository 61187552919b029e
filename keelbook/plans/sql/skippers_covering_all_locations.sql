SELECT email FROM sailors
EXCEPT
SELECT email FROM (
    SELECT email, latitude, longitude FROM sailors JOIN locations ON country_name = 'Portugal'
    EXCEPT
    ({{_visits}})
)
