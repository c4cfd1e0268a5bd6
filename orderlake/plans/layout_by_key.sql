SELECT order_id, customer_id,
    (SELECT count(*) FROM core_items child WHERE child.order_id = o.order_id) AS n_items,
    (SELECT count(*) FROM core_payments child WHERE child.order_id = o.order_id) AS n_payments,
    (SELECT count(*) FROM core_history child WHERE child.order_id = o.order_id) AS n_status_changes,
    (SELECT count(*) FROM core_audit child WHERE child.order_id = o.order_id) AS n_audits
FROM core_orders o
