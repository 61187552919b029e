SELECT load_id, value_no, column_name, problem FROM ({{_load_values}}) WHERE problem IS NOT NULL
