SELECT payment_id, customer_id, amount
FROM core_payments JOIN core_orders USING (order_id) JOIN core_customers USING (customer_id)
WHERE amount < 50 AND payment_status = 'approved' AND city = 'Luque'
