SELECT order_id, customer_id, city
FROM core_orders JOIN core_customers USING (customer_id)
WHERE city = 'Ciudad del Este'
