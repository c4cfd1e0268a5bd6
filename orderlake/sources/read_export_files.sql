SELECT file_id, record_no, column_names[field_no] AS column_name, field_value
FROM file_verdicts JOIN file_fields USING (file_id)
WHERE verdict = 'ok' AND record_no > 0
