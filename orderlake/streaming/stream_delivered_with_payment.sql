SELECT DISTINCT order_id, status_history_id, payment_id
FROM checked_history h JOIN checked_payments p USING (order_id)
WHERE h.broken = [] AND p.broken = [] AND status = 'delivered' AND payment_status = 'approved'
