WITH key_values (table_name, row_no, column_name, key_value) AS (
    SELECT 'customers', row_no, 'email', email FROM checked_customers UNION ALL
    SELECT 'customers', row_no, 'phone', phone FROM checked_customers UNION ALL
    SELECT 'products', row_no, 'sku', sku FROM typed_products
)
SELECT *, count(key_value) OVER (PARTITION BY column_name, key_value) AS n_sharing
FROM key_values
QUALIFY n_sharing > 1
