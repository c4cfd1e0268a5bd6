WITH order_facts AS (
    SELECT order_id, segment, currency, channel, order_total, count(order_item_id) AS n_lines,
        coalesce(max(quantity), 0) AS largest_quantity, coalesce(sum(line_total), 0) AS lines_total
    FROM core_orders JOIN core_customers USING (customer_id) LEFT JOIN core_items USING (order_id)
    GROUP BY ALL
),
payment_facts AS (
    SELECT payment_id, segment, amount, order_total, p.currency,
        p.currency || '/' || o.currency AS currencies
    FROM core_payments p JOIN order_facts o USING (order_id)
),
measured (table_name, record_id, measure, peer_group, value, shift) AS (
    SELECT 'orders', order_id, 'order_total', segment || '/' || currency, order_total::DOUBLE, 1e-2
    FROM order_facts UNION ALL
    SELECT 'orders', order_id, 'n_lines', segment, n_lines, 1
    FROM order_facts UNION ALL
    SELECT 'orders', order_id, 'largest_quantity', segment, largest_quantity, 1
    FROM order_facts UNION ALL
    SELECT 'orders', order_id, 'total_to_lines', channel,
        (order_total + 0.01) / (lines_total + 0.01), 1e-2
    FROM order_facts UNION ALL
    SELECT 'payments', payment_id, 'amount', segment || '/' || currency, amount, 1e-2
    FROM payment_facts UNION ALL
    SELECT 'payments', payment_id, 'amount_to_order', currencies,
        (amount + 0.01) / (order_total + 0.01), 1e-2
    FROM payment_facts
),
stepped AS (SELECT *, floor(ln(value + shift) * 100) AS step FROM measured),
own_norms AS (
    SELECT measure, peer_group, count(*) / (count(*) + 30) AS trust,
        quantile_cont(step, [0.05, 0.5, 0.95]) AS own
    FROM stepped
    GROUP BY measure, peer_group
),
broad_norms AS (
    SELECT measure, quantile_cont(step, [0.05, 0.5, 0.95]) AS broad FROM stepped GROUP BY measure
),
norms AS (
    SELECT measure, peer_group, broad[1] + trust * (own[1] - broad[1]) AS low,
        broad[2] + trust * (own[2] - broad[2]) AS middle,
        broad[3] + trust * (own[3] - broad[3]) AS high,
        trust * (1 - trust) * (own[2] - broad[2]) ** 2 AS doubt
    FROM own_norms JOIN broad_norms USING (measure)
),
shares (table_name, record_id, peer_group, share) AS (
    SELECT 'orders', order_id, currency, count(*) OVER (PARTITION BY currency) / count(*) OVER ()
    FROM order_facts UNION ALL
    SELECT 'payments', payment_id, currencies,
        count(*) OVER (PARTITION BY currencies) / count(*) OVER ()
    FROM payment_facts
),
scored AS (
    SELECT table_name, record_id, measure, peer_group, value,
        round(exp(middle / 100) - shift, 2) AS typical_value,
        (step - middle)
            / greatest(sqrt(((if(step < middle, low, high) - middle) / 1.645) ** 2 + doubt), 50)
            AS score
    FROM stepped JOIN norms USING (measure, peer_group)
    UNION ALL
    SELECT table_name, record_id, 'currency_share', peer_group, share, NULL, -sqrt(-2 * ln(share))
    FROM shares
)
SELECT * FROM scored WHERE abs(score) > 3.5
