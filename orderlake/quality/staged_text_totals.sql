SELECT table_name, column_name, column_no,
    count(row_no) AS n_rows, count(row_no) - count(text) AS n_null,
    count(*) FILTER (text = '') AS n_empty, CAST(coalesce(sum(length(text)), 0) AS BIGINT) AS n_chars
FROM declared_columns LEFT JOIN cells USING (table_name, column_name)
GROUP BY ALL
