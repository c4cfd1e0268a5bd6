SELECT * FROM core_customers
