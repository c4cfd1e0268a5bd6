SELECT product_id, product_name, brand FROM core_products WHERE brand = 'Nova'
