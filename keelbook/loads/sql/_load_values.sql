WITH declared(target_table, column_name, kind, width) AS (
    VALUES ('boats', 'country', 'text', 70), ('boats', 'cni', 'text', 17),
           ('boats', 'boat_name', 'text', 30), ('boats', 'boat_class', 'text', 20),
           ('boats', 'boat_length', 'length', NULL), ('boats', 'year_of_registr', 'int', NULL),
           ('boats', 'picture_url', 'text', 300),
           ('locations', 'latitude', 'latitude', NULL),
           ('locations', 'longitude', 'longitude', NULL),
           ('locations', 'location_name', 'text', 80), ('locations', 'country_name', 'text', 70),
           ('crew', 'start_date', 'date', NULL), ('crew', 'end_date', 'date', NULL),
           ('crew', 'boat_country', 'text', 70), ('crew', 'cni', 'text', 17),
           ('crew', 'sailor', 'text', 50), ('crew', 'is_responsible', 'boolean', NULL)
), sent AS (
    SELECT DISTINCT load_id, target_table, generate_subscripts(column_names, 1)::INT AS value_no,
           unnest(column_names) AS column_name, unnest(column_values) AS value
    FROM load_rows
    WHERE len(column_names) = len(column_values)
)
SELECT *, CASE
    WHEN value IS NULL OR kind IS NULL THEN NULL
    WHEN kind = 'text' THEN if(length(value) > width, 'too_long', NULL)
    WHEN kind = 'boolean' THEN if(lower(value) IN ('true', 'false'), NULL, 'bad_type')
    WHEN kind = 'date' THEN if(
        regexp_full_match(value, '\d{4}-\d\d-\d\d') AND try_cast(value AS DATE) >= '0001-01-01',
        NULL, 'bad_type'
    )
    WHEN NOT regexp_full_match(value, if(kind = 'int', '[+-]?\d+', '[+-]?\d+(\.\d+)?'))
        THEN 'bad_type'
    WHEN CASE kind
        WHEN 'int' THEN try_cast(value AS INT) IS NULL
        WHEN 'length' THEN try_cast(value AS DECIMAL(5, 2)) IS NULL
        WHEN 'latitude' THEN try_cast(value AS DECIMAL(8, 6)) IS NULL
        ELSE try_cast(value AS DECIMAL(9, 6)) IS NULL
    END THEN 'overflow'
END AS problem
FROM sent LEFT JOIN declared USING (target_table, column_name)
