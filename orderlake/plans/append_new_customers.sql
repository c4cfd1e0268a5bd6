WITH new_phones AS (
    FROM checked_customers_next
    WHERE broken = [] AND phone NOT IN (SELECT phone FROM core_customers)
    QUALIFY row_no = min(row_no) OVER (PARTITION BY phone)
)
SELECT *, false AS inserted FROM core_customers
UNION ALL
SELECT * EXCLUDE (is_next, row_no, raw, broken), true
FROM new_phones
QUALIFY row_no = min(row_no) OVER (PARTITION BY customer_id)
    AND row_no = min(row_no) OVER (PARTITION BY email)
    AND customer_id NOT IN (SELECT customer_id FROM core_customers)
    AND email NOT IN (SELECT email FROM core_customers)
