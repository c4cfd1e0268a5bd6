WITH links (table_name, record_id, referenced_id, event_time, began, ended) AS (
    SELECT 'orders', order_id, customer_id, order_datetime, created_at, c.deleted_at
    FROM core_orders JOIN core_customers c USING (customer_id) UNION ALL
    SELECT 'order_items', order_item_id, product_id, order_datetime, created_at, p.deleted_at
    FROM core_items JOIN core_orders USING (order_id) JOIN core_products p USING (product_id) UNION ALL
    SELECT 'payments', payment_id, order_id, payment_datetime, order_datetime, deleted_at
    FROM core_payments JOIN core_orders USING (order_id) UNION ALL
    SELECT 'order_status_history', status_history_id, order_id, changed_at, order_datetime, deleted_at
    FROM core_history JOIN core_orders USING (order_id) UNION ALL
    SELECT 'order_audit', audit_id, order_id, changed_at, order_datetime, deleted_at
    FROM core_audit JOIN core_orders USING (order_id)
)
SELECT * EXCLUDE (began, ended), if(event_time < began, 'before_creation', 'after_deletion') AS problem
FROM links
WHERE event_time < began OR event_time > ended
