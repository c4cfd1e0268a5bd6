SELECT row_no, email, customer_id, full_name, is_active
FROM (SELECT row_no, email FROM checked_customers_next) LEFT JOIN core_customers USING (email)
