WITH seniors AS (SELECT email FROM sailors WHERE list_contains(subtypes, 'Senior')),
tested AS (
    SELECT start_date, end_date, country, cni, responsible,
           count(DISTINCT sailor) FILTER (is_responsible) AS n_flagged,
           min(sailor) FILTER (is_responsible) AS flagged,
           bool_or(sailor = responsible) AS is_in_crew
    FROM reservations LEFT JOIN ({{_crew}}) USING (start_date, end_date, country, cni)
    GROUP BY ALL
), problems AS (
    SELECT start_date, end_date, country, cni, unnest([
        if(n_flagged != 1, 'not_one_flagged', NULL),
        if(n_flagged = 1 AND flagged NOT IN (FROM seniors), 'flagged_not_senior', NULL),
        if(is_in_crew, NULL, 'responsible_not_in_crew'),
        if(responsible IN (FROM seniors), NULL, 'responsible_not_senior')
    ]) AS problem
    FROM tested
)
SELECT * FROM problems WHERE problem IS NOT NULL
