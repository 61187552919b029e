WITH checked AS (
    SELECT *, CASE
        WHEN '' IN (email, firstname, surname) THEN 'missing_field'
        WHEN stype NOT IN ('junior', 'senior') THEN 'bad_type'
        WHEN length(email) > 100 OR length(firstname) > 60 OR length(surname) > 60 THEN 'bad_value'
        WHEN email IN (SELECT email FROM sailors) THEN 'duplicate'
    END AS fault
    FROM ({{_forms}})
    WHERE page = 'sailors' AND form_action = 'create'
), decided AS (
    SELECT *, coalesce(fault, if(request_id > min(request_id) OVER same, 'duplicate', NULL))
        AS reason
    FROM checked
    WINDOW same AS (PARTITION BY email, fault)
)
SELECT {{_outcome}} FROM decided
