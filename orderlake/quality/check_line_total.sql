SELECT row_no, order_item_id, quantity, unit_price, line_total,
    CAST(CAST(unit_price AS DECIMAL(21, 2)) * quantity AS DECIMAL(21, 2)) AS expected_total
FROM checked_items
WHERE 'line_total:line_total' IN broken
