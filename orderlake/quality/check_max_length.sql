SELECT table_name, row_no, column_name, CAST(length(trim(text, ' ')) AS INTEGER) AS n_chars,
    CASE WHEN column_name IN ('full_name', 'product_name') THEN 100
         WHEN column_name = 'sku' THEN 14
         WHEN column_name = 'phone' THEN 13
         WHEN column_name IN ('old_value', 'new_value') THEN 6
         WHEN column_name = 'currency' THEN 3
         ELSE 50 END AS max_chars
FROM broken_cells
WHERE rule_name = 'max_length'
