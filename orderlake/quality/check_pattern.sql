SELECT table_name, row_no, column_name,
    trim(CASE WHEN column_name IN ('email', 'category') THEN lower(text)
              WHEN column_name IN ('currency', 'old_value', 'new_value') THEN upper(text)
              ELSE text END, ' ') AS bad_value
FROM broken_cells
WHERE rule_name = 'pattern'
