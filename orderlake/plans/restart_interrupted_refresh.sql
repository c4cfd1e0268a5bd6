SELECT 'stopped' AS phase, table_name, 0 AS n_visible, 0 AS id_sum FROM declared
UNION ALL
SELECT unnest(['restarted', 'repeated']), * FROM core_totals
