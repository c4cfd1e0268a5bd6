WITH top_values AS (
    SELECT table_name, column_name, text AS top_value, count(*) AS n
    FROM cells WHERE text IS NOT NULL
    GROUP BY table_name, column_name, text
    QUALIFY row_number() OVER (PARTITION BY table_name, column_name ORDER BY n DESC, text) = 1
)
SELECT table_name, column_name, count(row_no) AS n_rows, count(row_no) - count(text) AS n_null,
    count(*) FILTER (text SIMILAR TO ' *') AS n_blank,
    count(*) FILTER (text NOT SIMILAR TO ' *' AND (text LIKE ' %' OR text LIKE '% ')) AS n_padded,
    count(DISTINCT text) AS n_distinct, CAST(max(length(text)) AS INTEGER) AS max_chars,
    top_value, coalesce(n, 0) AS top_count
FROM declared_columns
LEFT JOIN cells USING (table_name, column_name)
LEFT JOIN top_values USING (table_name, column_name)
GROUP BY ALL
