SELECT phone, row_no, customer_id, full_name, email, count(*) OVER same_phone - 1 AS n_skipped
FROM valid_customers
WINDOW same_phone AS (PARTITION BY phone)
QUALIFY row_no = min(row_no) OVER same_phone
