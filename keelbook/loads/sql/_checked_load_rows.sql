WITH gathered AS (
    SELECT load_id, count(DISTINCT column_name) FILTER (kind IS NOT NULL) AS n_known,
           count(problem) AS n_problems,
           count(value) FILTER (column_name NOT IN ('picture_url', 'is_responsible')) AS n_required,
           bool_or(column_name = 'is_responsible' AND value IS NULL) AS has_null_flag
    FROM ({{_load_values}})
    GROUP BY load_id
), shaped AS (
    SELECT DISTINCT *, if(
        target_table IN ('boats', 'locations', 'crew') AND len(column_names) = len(column_values)
            AND len(column_names) = coalesce(n_known, 0),
        map(column_names, column_values), NULL
    ) AS sent
    FROM load_rows LEFT JOIN gathered USING (load_id)
)
SELECT load_id, target_table, sent, CASE
    WHEN sent IS NULL THEN 'bad_shape'
    WHEN n_problems > 0 THEN 'bad_value'
    WHEN coalesce(n_required, 0) < MAP {'boats': 6, 'locations': 4, 'crew': 5}[target_table]
        OR has_null_flag THEN 'missing_value'
    WHEN try_cast(sent['boat_length'] AS DECIMAL(5, 2)) <= 0
        OR try_cast(sent['year_of_registr'] AS INT) < 1900 THEN 'check_failed'
    WHEN NOT CASE target_table
        WHEN 'boats' THEN sent['country'] IN (SELECT country_name FROM countries)
            AND sent['boat_class'] IN (SELECT class_name FROM boat_classes)
        WHEN 'locations' THEN sent['country_name'] IN (SELECT country_name FROM countries)
        ELSE sent['sailor'] IN (SELECT email FROM sailors)
            AND [sent['start_date'], sent['end_date'], sent['boat_country'], sent['cni']]
                IN (SELECT [start_date::TEXT, end_date::TEXT, country, cni] FROM reservations)
    END THEN 'unknown_parent'
END AS reason
FROM shaped
