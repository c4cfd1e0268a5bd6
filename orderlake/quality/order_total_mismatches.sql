SELECT order_id, currency, order_total, count(order_item_id) AS n_items,
    coalesce(sum(line_total), 0) AS items_total, order_total - items_total AS difference
FROM core_orders LEFT JOIN core_items USING (order_id)
GROUP BY order_id, currency, order_total
HAVING difference <> 0
