WITH changed AS (FROM next_order_versions EXCEPT FROM core_orders)
SELECT *, if(order_id IN (SELECT order_id FROM core_orders), 'updated', 'inserted') AS outcome
FROM changed
UNION ALL
SELECT *, 'unchanged' FROM core_orders ANTI JOIN changed USING (order_id)
