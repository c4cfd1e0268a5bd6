SELECT currency, coalesce(period, 'ALL') AS order_month, coalesce(way, 'ALL') AS channel,
    coalesce(kind, 'ALL') AS category, count(DISTINCT order_id) AS n_orders,
    count(DISTINCT customer_id) AS n_customers, CAST(sum(quantity) AS BIGINT) AS units,
    sum(line_total) AS revenue
FROM (
    SELECT currency, strftime(order_datetime, '%Y-%m') AS period, channel AS way, category AS kind,
        order_id, customer_id, quantity, line_total
    FROM core_items JOIN core_orders USING (order_id) JOIN core_products USING (product_id)
    WHERE current_status NOT IN ('cancelled', 'refunded')
)
GROUP BY currency, ROLLUP (period, way, kind)
