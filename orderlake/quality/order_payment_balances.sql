SELECT *, order_total - approved_total AS balance,
    CASE WHEN balance = 0 THEN 'settled'
         WHEN balance < 0 THEN 'overpaid'
         WHEN approved_total = 0 THEN 'unpaid'
         ELSE 'underpaid' END AS settlement
FROM (
    SELECT order_id, o.currency, order_total,
        sum(if(p.currency = o.currency AND payment_status = 'approved', amount, 0)) AS approved_total,
        sum(if(p.currency = o.currency AND payment_status = 'refunded', amount, 0)) AS refunded_total,
        count(*) FILTER (p.currency <> o.currency) AS n_other_currency
    FROM core_orders o LEFT JOIN core_payments p USING (order_id)
    GROUP BY ALL
)
