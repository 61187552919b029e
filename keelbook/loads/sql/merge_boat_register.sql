WITH latest AS (
    SELECT sent['country'] AS country, sent['cni'] AS cni, sent['boat_name'] AS boat_name,
           sent['boat_class'] AS boat_class, sent['boat_length']::DECIMAL(5, 2) AS boat_length,
           sent['year_of_registr']::INT AS year_of_registr, sent['picture_url'] AS picture_url
    FROM ({{_checked_load_rows}})
    WHERE target_table = 'boats' AND reason IS NULL
    QUALIFY load_id = max(load_id) OVER (PARTITION BY country, cni)
), changed AS (FROM latest EXCEPT FROM boats)
SELECT *, if((country, cni) IN (SELECT (country, cni) FROM boats), 'updated', 'inserted')
       AS merge_result
FROM changed
UNION
SELECT *, 'unchanged' FROM boats ANTI JOIN changed USING (country, cni)
