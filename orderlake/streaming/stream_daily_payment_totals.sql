SELECT CAST(payment_datetime AS DATE) AS payment_date, currency, payment_status,
    count(*) AS n_payments, sum(amount) AS total
FROM checked_payments
WHERE row_no IN (SELECT min(row_no) FROM checked_payments WHERE broken = [] GROUP BY payment_id)
GROUP BY ALL
