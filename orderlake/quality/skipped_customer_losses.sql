WITH lost_customers AS (
    SELECT customer_id FROM fated_customers WHERE fate = 'repeated_phone'
    EXCEPT SELECT customer_id FROM core_customers
),
lost_orders AS (
    SELECT DISTINCT customer_id AS owner, order_id FROM checked_orders ANTI JOIN core_orders USING (order_id)
)
SELECT customer_id,
    (SELECT count(order_id) FROM lost_orders WHERE owner = customer_id) AS n_orders,
    (SELECT count(*) FROM lost_orders JOIN typed_items USING (order_id)
     WHERE owner = customer_id) AS n_items,
    (SELECT count(*) FROM lost_orders JOIN typed_payments USING (order_id)
     WHERE owner = customer_id) AS n_payments,
    (SELECT count(*) FROM lost_orders JOIN typed_history USING (order_id)
     WHERE owner = customer_id) AS n_status_changes,
    (SELECT count(*) FROM lost_orders JOIN typed_audit USING (order_id)
     WHERE owner = customer_id) AS n_audits
FROM lost_customers
