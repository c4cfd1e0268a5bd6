WITH named (table_name, row_no, column_name, missing_id, other_table) AS (
    SELECT 'orders', row_no, 'customer_id', customer_id, 'customers' FROM checked_orders UNION ALL
    SELECT 'order_items', row_no, 'product_id', product_id, 'products' FROM typed_items UNION ALL
    SELECT 'order_items', row_no, 'order_id', order_id, 'orders' FROM typed_items UNION ALL
    SELECT 'payments', row_no, 'order_id', order_id, 'orders' FROM typed_payments UNION ALL
    SELECT 'order_status_history', row_no, 'order_id', order_id, 'orders' FROM typed_history UNION ALL
    SELECT 'order_audit', row_no, 'order_id', order_id, 'orders' FROM typed_audit
)
SELECT * EXCLUDE other_table
FROM named ANTI JOIN fates ON fates.table_name = other_table AND id = missing_id
WHERE missing_id IS NOT NULL
