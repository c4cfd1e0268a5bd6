SELECT raw.order_id, raw.customer_id FROM checked_orders ANTI JOIN core_customers USING (customer_id)
