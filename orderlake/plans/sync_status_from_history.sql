SELECT order_id, current_status AS old_status, status AS new_status, status_history_id, changed_at
FROM core_orders JOIN core_history USING (order_id)
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, status_history_id DESC) = 1
    AND old_status <> new_status
