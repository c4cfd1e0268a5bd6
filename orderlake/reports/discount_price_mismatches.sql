WITH priced AS (
    SELECT *, list_price - list_price * discount_rate AS expected
    FROM core_items
    JOIN (SELECT product_id, unit_price AS list_price FROM core_products) USING (product_id)
)
SELECT order_item_id, product_id, list_price, discount_rate, unit_price
FROM priced
WHERE unit_price NOT BETWEEN expected - 0.01 AND expected + 0.01
