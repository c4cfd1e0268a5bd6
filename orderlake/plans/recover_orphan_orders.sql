WITH skipped AS (
    FROM fated_customers ANTI JOIN core_customers USING (customer_id)
    WHERE fate = 'repeated_phone'
    QUALIFY row_no = min(row_no) OVER (PARTITION BY customer_id)
),
owners AS (
    SELECT s.customer_id, c.customer_id AS owner_id
    FROM skipped s
        JOIN core_customers c ON s.phone = c.phone AND lower(s.full_name) = lower(c.full_name)
    WHERE s.full_name <> ''
),
adopted AS (
    SELECT order_id, customer_id, owner_id
    FROM checked_orders JOIN owners USING (customer_id) ANTI JOIN core_orders USING (order_id)
    WHERE broken = []
    QUALIFY row_no = min(row_no) OVER (PARTITION BY order_id)
),
candidates (child, id, order_id, row_no, broken, allowed) AS (
    SELECT 'item', order_item_id, order_id, row_no, broken,
        product_id IN (SELECT product_id FROM core_products)
    FROM checked_items ANTI JOIN core_items USING (order_item_id)
    UNION ALL
    SELECT 'payment', payment_id, order_id, row_no, broken, true
    FROM checked_payments ANTI JOIN core_payments USING (payment_id)
    UNION ALL
    SELECT 'change', status_history_id, order_id, row_no, broken, true
    FROM checked_history ANTI JOIN core_history USING (status_history_id)
    UNION ALL
    SELECT 'audit', audit_id, order_id, row_no, broken, true
    FROM checked_audit ANTI JOIN core_audit USING (audit_id)
),
inserted AS (
    FROM candidates SEMI JOIN adopted USING (order_id)
    WHERE broken = []
    QUALIFY row_no = min(row_no) OVER (PARTITION BY child, id) AND allowed
)
SELECT order_id, adopted.customer_id AS skipped_customer_id, owner_id AS customer_id,
    count(*) FILTER (child = 'item') AS n_items,
    count(*) FILTER (child = 'payment') AS n_payments,
    count(*) FILTER (child = 'change') AS n_status_changes,
    count(*) FILTER (child = 'audit') AS n_audits
FROM adopted LEFT JOIN inserted USING (order_id)
GROUP BY ALL
