WITH marked AS (
    SELECT *, status IS DISTINCT FROM lag(status) OVER in_time AS starts
    FROM core_history
    WINDOW in_time AS (PARTITION BY order_id ORDER BY changed_at, status_history_id)
),
numbered AS (
    SELECT *, CAST(count(*) FILTER (starts) OVER in_time AS INTEGER) AS period_no
    FROM marked
    WINDOW in_time AS (PARTITION BY order_id ORDER BY changed_at, status_history_id)
)
SELECT order_id, period_no, status, min(changed_at) AS valid_from,
    lead(min(changed_at)) OVER (PARTITION BY order_id ORDER BY period_no) AS valid_to,
    count(*) AS n_changes
FROM numbered
GROUP BY order_id, period_no, status
