WITH line_lists AS (
    SELECT order_id, page_no,
        list(struct_pack(order_item_id, sku, quantity, line_total) ORDER BY order_item_id) AS entries
    FROM (
        SELECT *, (row_number() OVER (PARTITION BY order_id ORDER BY order_item_id) + 99) // 100 AS page_no
        FROM core_items JOIN core_products USING (product_id)
    )
    GROUP BY order_id, page_no
),
payment_lists AS (
    SELECT order_id, page_no,
        list(struct_pack(payment_id, payment_status, amount, currency) ORDER BY payment_id) AS entries
    FROM (
        SELECT *, (row_number() OVER (PARTITION BY order_id ORDER BY payment_id) + 99) // 100 AS page_no
        FROM core_payments
    )
    GROUP BY order_id, page_no
),
pages AS (
    SELECT order_id, page_no FROM line_lists
    UNION SELECT order_id, page_no FROM payment_lists
    UNION SELECT order_id, 1 FROM core_orders
)
SELECT order_id, page_no, order_datetime, current_status, currency, order_total, customer_id,
    full_name, city,
    coalesce(line_lists.entries, []) AS order_lines, coalesce(payment_lists.entries, []) AS payments
FROM pages
JOIN core_orders USING (order_id)
JOIN core_customers USING (customer_id)
LEFT JOIN line_lists USING (order_id, page_no)
LEFT JOIN payment_lists USING (order_id, page_no)
