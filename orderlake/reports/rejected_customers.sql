SELECT raw.customer_id, raw.phone
FROM checked_customers staged
WHERE staged.customer_id NOT IN (SELECT customer_id FROM core_customers)
