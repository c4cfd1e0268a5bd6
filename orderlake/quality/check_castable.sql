SELECT table_name, row_no, column_name, text AS raw_value FROM broken_cells WHERE rule_name = 'cast'
