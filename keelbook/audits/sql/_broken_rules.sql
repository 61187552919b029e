SELECT DISTINCT table_name, entry.key AS rule, row_key
FROM (SELECT table_name, row_key, unnest(map_entries(faults)) AS entry FROM tested)
WHERE entry.value
