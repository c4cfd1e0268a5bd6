SELECT table_name, row_no,
    split_part(rule, ':', 1) AS column_name, split_part(rule, ':', 2) AS rule_name
FROM (SELECT table_name, row_no, unnest(violations) AS rule FROM fates)
