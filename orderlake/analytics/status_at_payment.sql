SELECT payment_id, p.order_id, payment_status, status_history_id, status AS order_status
FROM core_payments p ASOF LEFT JOIN (
    FROM core_history
    QUALIFY status_history_id = max(status_history_id) OVER (PARTITION BY order_id, changed_at)
) h ON h.order_id = p.order_id AND changed_at <= payment_datetime
