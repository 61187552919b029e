WITH decided AS (
    SELECT *, coalesce(fault, if(request_id > min(request_id) OVER same, 'duplicate', NULL))
        AS reason
    FROM ({{_checked_crew_adds}})
    WINDOW same AS (PARTITION BY r, sailor)
)
SELECT {{_outcome}} FROM decided
