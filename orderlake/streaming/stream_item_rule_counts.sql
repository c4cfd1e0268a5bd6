SELECT split_part(rule, ':', 1) AS column_name, split_part(rule, ':', 2) AS rule_name,
    count(*) AS n_violations, min(row_no) AS first_row_no, max(row_no) AS last_row_no
FROM (SELECT row_no, unnest(broken) AS rule FROM checked_items)
GROUP BY ALL
