SELECT audit_id, order_id, field_name, old_value,
    lag(audit_id) OVER edits AS previous_audit_id, lag(new_value) OVER edits AS previous_new_value
FROM core_audit
WINDOW edits AS (PARTITION BY order_id, field_name ORDER BY changed_at, audit_id)
QUALIFY old_value <> previous_new_value
