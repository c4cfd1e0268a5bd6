WITH RECURSIVE firsts AS (
    SELECT row_no, unnest([by_phone, by_email]) AS first_row_no
    FROM (
        SELECT row_no, min(row_no) OVER (PARTITION BY phone) AS by_phone,
            min(row_no) OVER (PARTITION BY email) AS by_email
        FROM valid_customers
    )
),
links (here, there) AS (FROM firsts UNION ALL SELECT first_row_no, row_no FROM firsts),
reached (start, here) AS (
    SELECT row_no, row_no FROM firsts GROUP BY row_no HAVING min(first_row_no) = row_no
    UNION
    SELECT start, there FROM reached JOIN links USING (here) WHERE there > start
),
grouped AS (SELECT here AS row_no, min(start) AS group_row_no FROM reached GROUP BY here)
SELECT member.row_no, member.customer_id, group_row_no, head.customer_id AS group_customer_id,
    count(*) OVER (PARTITION BY group_row_no) AS group_size
FROM grouped
JOIN valid_customers member ON member.row_no = grouped.row_no
JOIN valid_customers head ON head.row_no = group_row_no
