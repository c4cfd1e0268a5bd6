SELECT order_id, customer_id, row_number() OVER history AS order_no,
    CAST(date_diff('day', lag(order_datetime) OVER history, order_datetime) AS INTEGER)
        AS days_since_previous,
    currency,
    sum(order_total) OVER (PARTITION BY customer_id, currency ORDER BY order_datetime, order_id)
        AS running_total
FROM core_orders
WINDOW history AS (PARTITION BY customer_id ORDER BY order_datetime, order_id)
