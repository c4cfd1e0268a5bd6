SELECT order_id, line_total FROM core_items WHERE line_total > 1000
