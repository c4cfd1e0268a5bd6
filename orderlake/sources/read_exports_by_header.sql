WITH defaults (table_name, column_name, default_text) AS (VALUES
    ('products', 'is_active', 'true'),
    ('orders', 'is_active', 'true'),
    ('order_items', 'discount_rate', '0'),
    ('order_status_history', 'changed_at', '2026-08-01 00:00:00')
),
bindings AS (
    SELECT file_id, column_name, default_text, list_position(header, column_name) AS field_no
    FROM file_verdicts v
    JOIN declared_columns USING (table_name)
    LEFT JOIN defaults USING (table_name, column_name)
    WHERE verdict IN ('ok', 'bad_field_count')
        AND NOT EXISTS (FROM file_records r WHERE r.file_id = v.file_id AND n_fields <> len(header))
    QUALIFY bool_and(field_no IS NOT NULL OR default_text IS NOT NULL) OVER (PARTITION BY file_id)
)
SELECT file_id, record_no, column_name,
    if(field_no IS NULL, default_text, field_value) AS field_value, field_no IS NULL AS defaulted
FROM bindings
JOIN file_records USING (file_id)
LEFT JOIN file_fields USING (file_id, record_no, field_no)
