WITH entries AS (
    SELECT order_id, product_id, count(*) OVER (PARTITION BY product_id) AS n
    FROM (SELECT DISTINCT order_id, product_id FROM core_items)
)
SELECT a.product_id AS product_id_a, b.product_id AS product_id_b, count(*) AS n_both,
    a.n AS n_a, b.n AS n_b,
    n_both * (SELECT count(DISTINCT order_id) FROM entries) / (n_a * n_b) AS lift
FROM entries a JOIN entries b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY product_id_a, product_id_b, n_a, n_b
HAVING n_both >= 3
