SELECT table_name,
    count(DISTINCT v.file_id) FILTER (verdict IN ('ok', 'empty')) AS n_files_accepted,
    count(DISTINCT v.file_id) FILTER (verdict NOT IN ('ok', 'empty')) AS n_files_refused,
    count(*) FILTER (field_no = 1) AS n_records,
    count(field_no) - count(field_value) AS n_null_fields
FROM declared
LEFT JOIN file_verdicts v USING (table_name)
LEFT JOIN file_fields f ON f.file_id = v.file_id AND verdict = 'ok' AND record_no > 0
GROUP BY table_name
