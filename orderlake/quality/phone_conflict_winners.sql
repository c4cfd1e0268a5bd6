SELECT row_no, customer_id, phone,
    min(row_no) OVER same_phone AS kept_row_no,
    arg_min(customer_id, row_no) OVER same_phone AS kept_customer_id,
    count(*) OVER same_phone AS n_sharing
FROM valid_customers
WINDOW same_phone AS (PARTITION BY phone)
QUALIFY row_no > kept_row_no
