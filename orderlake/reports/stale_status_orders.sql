SELECT order_id, current_status
FROM core_orders SEMI JOIN (FROM core_payments WHERE payment_status = 'approved') USING (order_id)
WHERE current_status = 'created'
