WITH versions AS (
    SELECT is_new, order_id, CAST(customer_id AS VARCHAR) AS customer_id,
        strftime(order_datetime, '%Y-%m-%d %H:%M:%S.%f') AS order_datetime,
        channel, currency, current_status, CAST(is_active AS VARCHAR) AS is_active,
        strftime(deleted_at, '%Y-%m-%d %H:%M:%S.%f') AS deleted_at,
        CAST(order_total AS VARCHAR) AS order_total
    FROM (SELECT false AS is_new, * FROM core_orders UNION ALL SELECT true, * FROM next_order_versions)
),
fields AS (
    FROM versions UNPIVOT INCLUDE NULLS (text FOR field_name IN (COLUMNS(* EXCLUDE (is_new, order_id))))
)
SELECT order_id, field_name, before.text AS old_value, after.text AS new_value
FROM fields before JOIN fields after USING (order_id, field_name)
WHERE after.is_new AND NOT before.is_new AND before.text IS DISTINCT FROM after.text
