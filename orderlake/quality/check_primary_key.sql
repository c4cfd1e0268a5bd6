SELECT table_name, row_no, id AS key_value,
    count(*) OVER same_id AS n_sharing, min(row_no) OVER same_id AS first_row_no
FROM fates
WHERE id IS NOT NULL
WINDOW same_id AS (PARTITION BY table_name, id)
QUALIFY n_sharing > 1
