WITH money (table_name, code, fate, value) AS (
    SELECT 'orders', currency, fate, order_total FROM fated_orders UNION ALL
    SELECT 'payments', currency, fate, amount FROM fated_payments
)
SELECT table_name, if(code SIMILAR TO '[A-Z]{3}', code, 'unknown') AS currency, fate,
    count(*) AS n_rows, count(*) - count(value) AS n_without_value, coalesce(sum(value), 0) AS total
FROM money
GROUP BY ALL
