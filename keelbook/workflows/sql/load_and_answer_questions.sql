SELECT 'natural_key' AS model, * FROM (
    WITH {{_natural_key_verdicts}}
    FROM (WITH {{_loaded_records}} FROM ({{sailing_records_report}}))
)
UNION ALL BY NAME
SELECT 'id_key' AS model, section, answer AS subject FROM (
    WITH {{_id_key_verdicts}}
    FROM (WITH {{_loaded_records}} FROM ({{fleet_usage_report}}))
)
