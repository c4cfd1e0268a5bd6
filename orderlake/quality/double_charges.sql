SELECT payment_id, order_id, amount, currency, previous_payment_id, gap // 1000000 AS gap_seconds
FROM (
    SELECT *, lag(payment_id) OVER alike AS previous_payment_id,
        epoch_us(payment_datetime) - epoch_us(lag(payment_datetime) OVER alike) AS gap
    FROM core_payments
    WHERE payment_status = 'approved'
    WINDOW alike AS (
        PARTITION BY order_id, method, currency, amount ORDER BY payment_datetime, payment_id
    )
)
WHERE gap <= 600000000
