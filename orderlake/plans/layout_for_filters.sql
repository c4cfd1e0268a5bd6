WITH filter_values (table_name, column_name, filter_value, id) AS (
    SELECT 'orders', 'order_datetime', strftime(order_datetime, '%Y-%m'), order_id
    FROM core_orders UNION ALL
    SELECT 'orders', 'current_status', current_status, order_id
    FROM core_orders UNION ALL
    SELECT 'order_status_history', 'changed_at', strftime(changed_at, '%Y-%m'), status_history_id
    FROM core_history UNION ALL
    SELECT 'payments', 'payment_status', payment_status, payment_id
    FROM core_payments
)
SELECT table_name, column_name, filter_value, count(*) AS n_rows,
    CAST(sum(id) AS DECIMAL(38, 0)) AS id_sum
FROM filter_values
GROUP BY ALL
