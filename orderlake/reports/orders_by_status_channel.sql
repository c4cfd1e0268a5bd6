SELECT order_id, channel, current_status
FROM core_orders
WHERE current_status = 'paid' AND channel = 'mobile'
