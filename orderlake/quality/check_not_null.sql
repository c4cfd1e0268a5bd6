SELECT table_name, row_no, column_name, if(text IS NULL, 'missing', 'unreadable') AS cause
FROM broken_cells
WHERE rule_name = 'not_null'
