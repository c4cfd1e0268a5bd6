SELECT status_history_id, order_id, status, reason
FROM core_history
WHERE status IN ('cancelled', 'refunded') AND reason IS NULL
