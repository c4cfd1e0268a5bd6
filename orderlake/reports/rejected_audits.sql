SELECT raw.audit_id, raw.old_value, raw.new_value FROM typed_audit ANTI JOIN core_audit USING (audit_id)
