SELECT file_id, verdict, n_records, n_bad, first_bad, header_match
FROM file_verdicts LEFT JOIN (
    SELECT file_id, count(record_no) AS n_records,
        count(*) FILTER (n_fields <> len(column_names)) AS n_bad,
        min(record_no) FILTER (n_fields <> len(column_names)) AS first_bad,
        CASE WHEN header IS NOT DISTINCT FROM column_names THEN 'same'
             WHEN list_sort(header) IS NOT DISTINCT FROM list_sort(column_names) THEN 'reordered'
             ELSE 'different' END AS header_match
    FROM file_verdicts LEFT JOIN file_records USING (file_id)
    WHERE verdict IN ('ok', 'bad_field_count')
    GROUP BY ALL
) USING (file_id)
