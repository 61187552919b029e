WITH checked AS (
    SELECT *, CASE
        WHEN '' IN (start_date, end_date, boat_key, responsible) THEN 'missing_field'
        WHEN cut IS NULL THEN 'bad_key'
        WHEN start_day > end_day THEN 'bad_interval'
        WHEN start_day IS NULL OR end_day IS NULL OR length(boat_country) > 70
            OR length(boat_cni) > 17 OR length(responsible) > 50 THEN 'bad_value'
        WHEN (start_day, end_day, boat_country, boat_cni)
            IN (SELECT (start_date, end_date, country, cni) FROM reservations) THEN 'duplicate'
    END AS fault, CASE
        WHEN (boat_country, boat_cni) NOT IN (SELECT (country, cni) FROM boats) THEN 'unknown_boat'
        WHEN responsible NOT IN (SELECT email FROM sailors WHERE list_contains(subtypes, 'Senior'))
            THEN 'not_senior'
    END AS objection
    FROM ({{_forms}})
    WHERE page = 'reservations' AND form_action = 'create'
), decided AS (
    SELECT *, min(request_id) FILTER (coalesce(fault, objection) IS NULL) OVER same AS winner,
           coalesce(fault, if(request_id > winner, 'duplicate', objection)) AS reason
    FROM checked
    WINDOW same AS (PARTITION BY start_day, end_day, boat_country, boat_cni)
)
SELECT {{_outcome}} FROM decided
