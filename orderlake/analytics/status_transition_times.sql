WITH transitions AS (
    SELECT order_id, channel, lag(status) OVER in_time AS from_status, status AS to_status,
        (epoch_us(changed_at) - epoch_us(lag(changed_at) OVER in_time)) // 1000000 AS duration
    FROM core_history JOIN core_orders USING (order_id)
    WINDOW in_time AS (PARTITION BY order_id ORDER BY changed_at, status_history_id)
)
SELECT channel, from_status, to_status, count(*) AS n_transitions,
    count(DISTINCT order_id) AS n_orders,
    list_sort(list(duration))[(count(*) + 1) // 2] AS median_seconds,
    list_sort(list(duration))[(9 * count(*) + 9) // 10] AS p90_seconds,
    max(duration) AS max_seconds
FROM transitions
WHERE from_status IS NOT NULL
GROUP BY channel, from_status, to_status
