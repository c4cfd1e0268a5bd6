SELECT * FROM core_orders
