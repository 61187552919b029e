SELECT 'used' AS section, name AS answer FROM ({{boats_used_in_trips}})
UNION ALL SELECT 'idle', name FROM ({{boats_idle_rows}})
UNION ALL SELECT 'responsible', name FROM ({{boats_by_flag_and_responsible}})
UNION ALL SELECT 'uncertified', full_name FROM ({{skippers_without_class_certificate}})
