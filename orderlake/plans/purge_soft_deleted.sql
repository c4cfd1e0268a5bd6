WITH due_orders AS (SELECT order_id FROM core_orders WHERE deleted_at < TIMESTAMP '2026-06-01'),
by_order (table_name, id, order_id) AS (
    SELECT 'orders', order_id, order_id FROM core_orders
    UNION ALL SELECT 'order_items', order_item_id, order_id FROM core_items
    UNION ALL SELECT 'payments', payment_id, order_id FROM core_payments
    UNION ALL SELECT 'order_status_history', status_history_id, order_id FROM core_history
    UNION ALL SELECT 'order_audit', audit_id, order_id FROM core_audit
),
records (table_name, id, due, named) AS (
    SELECT table_name, id, order_id IN (FROM due_orders), false FROM by_order
    UNION ALL
    SELECT 'customers', customer_id, deleted_at < TIMESTAMP '2026-06-01',
        customer_id IN (SELECT customer_id FROM core_orders ANTI JOIN due_orders USING (order_id))
    FROM core_customers
    UNION ALL
    SELECT 'products', product_id, deleted_at < TIMESTAMP '2026-06-01',
        product_id IN (SELECT product_id FROM core_items ANTI JOIN due_orders USING (order_id))
    FROM core_products
)
SELECT table_name,
    CASE WHEN due AND named THEN 'held' WHEN due THEN 'purged' ELSE 'kept' END AS outcome,
    count(*) AS n_rows, sum(id)::DECIMAL(38, 0) AS id_sum
FROM records
GROUP BY ALL
