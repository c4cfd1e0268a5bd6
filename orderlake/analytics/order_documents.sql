WITH line_lists AS (
    SELECT order_id,
        list(struct_pack(order_item_id, sku, quantity, line_total) ORDER BY order_item_id) AS entries
    FROM core_items JOIN core_products USING (product_id)
    GROUP BY order_id
),
payment_lists AS (
    SELECT order_id,
        list(struct_pack(payment_id, payment_status, amount, currency) ORDER BY payment_id) AS entries
    FROM core_payments
    GROUP BY order_id
)
SELECT order_id, order_datetime, current_status, currency, order_total, customer_id, full_name, city,
    coalesce(line_lists.entries, []) AS order_lines, coalesce(payment_lists.entries, []) AS payments
FROM core_orders
JOIN core_customers USING (customer_id)
LEFT JOIN line_lists USING (order_id)
LEFT JOIN payment_lists USING (order_id)
