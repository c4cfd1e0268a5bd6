WITH edits AS (
    SELECT *, changed_at > TIMESTAMP '2026-01-01' AS undone FROM core_audit
),
codes AS (
    SELECT order_id, field_name, count(*) FILTER (undone) AS n_undone,
        coalesce(first(old_value ORDER BY changed_at, audit_id) FILTER (undone),
                 last(new_value ORDER BY changed_at, audit_id)) AS code
    FROM edits
    GROUP BY order_id, field_name
)
SELECT order_id, TIMESTAMP '2026-01-01' AS as_of, customer_id, order_datetime,
    coalesce(deleted_at > TIMESTAMP '2026-01-01', true) AS was_active,
    max(code) FILTER (field_name = 'current_status') AS current_status_code,
    max(code) FILTER (field_name = 'customer_phone') AS customer_phone_code,
    max(code) FILTER (field_name = 'notes') AS notes_code,
    max(code) FILTER (field_name = 'order_total') AS order_total_code,
    max(code) FILTER (field_name = 'shipping_address') AS shipping_address_code,
    CAST(coalesce(sum(n_undone), 0) AS BIGINT) AS n_edits_undone
FROM core_orders LEFT JOIN codes USING (order_id)
WHERE order_datetime <= TIMESTAMP '2026-01-01'
GROUP BY ALL
