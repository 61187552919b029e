WITH keyed AS (
    SELECT *, CASE target_table
        WHEN 'boats' THEN [sent['country'], sent['cni']]
        WHEN 'locations' THEN [try_cast(sent['latitude'] AS DECIMAL(8, 6))::TEXT,
                               try_cast(sent['longitude'] AS DECIMAL(9, 6))::TEXT]
        ELSE [sent['start_date'], sent['end_date'], sent['boat_country'],
            sent['cni'], sent['sailor']]
    END AS row_key
    FROM ({{_checked_load_rows}})
), held(target_table, row_key) AS (
    SELECT 'boats', [country, cni] FROM boats
    UNION SELECT 'locations', [latitude::TEXT, longitude::TEXT] FROM locations
    UNION SELECT 'crew', [start_date::TEXT, end_date::TEXT, boat_country, cni, sailor] FROM crew
)
SELECT load_id, target_table, CASE
    WHEN keyed.reason IS NOT NULL THEN keyed.reason
    WHEN held.row_key IS NOT NULL THEN 'duplicate'
    WHEN load_id > min(load_id) OVER (PARTITION BY target_table, row_key, keyed.reason)
        THEN 'duplicate'
END AS reason
FROM keyed LEFT JOIN held USING (target_table, row_key)
