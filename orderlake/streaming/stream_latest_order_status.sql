SELECT DISTINCT ON (order_id) order_id, status, changed_at, changed_by, reason
FROM checked_history
WHERE broken = []
ORDER BY order_id, changed_at DESC, status_history_id DESC, row_no
