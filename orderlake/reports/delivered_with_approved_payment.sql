SELECT status_history_id, order_id, status, payment_status
FROM core_history JOIN core_payments USING (order_id)
WHERE status = 'delivered' AND payment_status = 'approved'
