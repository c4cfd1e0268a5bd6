WITH versions AS (
    SELECT 'loaded' AS phase, * FROM core_orders
    UNION ALL SELECT 'merged', * FROM next_order_versions
    UNION ALL SELECT 'merged', * FROM core_orders ANTI JOIN next_order_versions USING (order_id)
),
approved AS (FROM core_payments WHERE payment_status = 'approved'),
listed (phase, report, id) AS (
    SELECT phase, 'orders_by_status_channel', order_id
    FROM versions WHERE current_status = 'paid' AND channel = 'mobile'
    UNION ALL
    SELECT phase, 'stale_status_orders', order_id
    FROM versions SEMI JOIN approved USING (order_id) WHERE current_status = 'created'
    UNION ALL
    SELECT unnest(['loaded', 'merged']), 'delivered_with_approved_payment', order_id
    FROM core_history JOIN approved USING (order_id) WHERE status = 'delivered'
    UNION ALL
    SELECT phase, 'small_payments_by_city', payment_id
    FROM approved JOIN versions USING (order_id) JOIN core_customers USING (customer_id)
    WHERE amount < 50 AND city = 'Luque'
    UNION ALL
    SELECT phase, unnest(['orders_by_status_channel', 'stale_status_orders',
        'delivered_with_approved_payment', 'small_payments_by_city']), NULL
    FROM (VALUES ('loaded'), ('merged')) phases (phase)
)
SELECT phase, report, count(id) AS n_rows, coalesce(sum(id), 0)::DECIMAL(38, 0) AS id_sum
FROM listed
GROUP BY ALL
