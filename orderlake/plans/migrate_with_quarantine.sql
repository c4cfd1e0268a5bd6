SELECT table_name, fate, count(*) AS n_rows, CAST(coalesce(sum(id), 0) AS DECIMAL(38, 0)) AS id_sum
FROM fates
GROUP BY table_name, fate
