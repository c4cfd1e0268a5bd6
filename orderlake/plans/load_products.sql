SELECT * FROM core_products
