WITH sales AS (
    SELECT category, product_id, sku, CAST(sum(quantity) AS BIGINT) AS units,
        sum(line_total) AS revenue,
        sum(line_total - quantity * CAST(unit_cost AS DECIMAL(21, 2))) AS margin
    FROM core_items JOIN core_orders USING (order_id) JOIN core_products USING (product_id)
    WHERE current_status NOT IN ('cancelled', 'refunded')
    GROUP BY ALL
)
SELECT category,
    CAST(row_number() OVER (PARTITION BY category ORDER BY margin DESC, product_id) AS INTEGER) AS rank_no,
    product_id, sku, units, revenue, margin
FROM sales
QUALIFY rank_no <= 10
