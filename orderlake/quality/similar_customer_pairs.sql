WITH named AS (
    SELECT customer_id, lower(city) AS city, lower(full_name) AS name
    FROM core_customers WHERE full_name <> '' AND city <> ''
),
-- A name fits (head, tail) if it is head and tail with at most one character between them.
gaps AS (
    SELECT customer_id, city, name, left(name, cut) AS head, substring(name, cut + 1 + width) AS tail
    FROM (SELECT *, unnest([0, 1]) AS width FROM (SELECT *, unnest(range(length(name) + 1)) AS cut FROM named))
)
SELECT DISTINCT a.customer_id AS customer_id_a, b.customer_id AS customer_id_b,
    if(a.name = b.name, 0, 1) AS distance
FROM gaps a JOIN gaps b USING (city, head, tail)
WHERE a.customer_id < b.customer_id
