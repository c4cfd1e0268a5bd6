SELECT table_name, row_no,
    if(read_time(text) IS NULL, 'inactive_without_time', 'active_with_time') AS problem
FROM broken_cells
WHERE rule_name = 'soft_delete'
