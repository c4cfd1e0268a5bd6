SELECT table_name, row_no, column_name,
    CASE column_name
        WHEN 'quantity' THEN CAST(read_int(text) AS DECIMAL(13, 3))
        WHEN 'discount_rate' THEN CAST(read_rate(text) AS DECIMAL(13, 3))
        ELSE CAST(read_money(text) AS DECIMAL(13, 3))
    END AS bad_value
FROM broken_cells
WHERE rule_name = 'range'
