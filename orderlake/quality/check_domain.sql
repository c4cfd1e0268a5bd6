SELECT table_name, row_no, column_name, lower(trim(text, ' ')) AS bad_value
FROM broken_cells
WHERE rule_name = 'domain'
