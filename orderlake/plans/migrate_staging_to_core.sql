SELECT *, sum(n_refused) OVER () = 0 AS published, if(published, n_staged - n_dropped, 0) AS n_visible
FROM (
    SELECT table_name, count(fate) AS n_staged,
        count(*) FILTER (fate IN ('orphan', 'no_amount', 'repeated_phone')) AS n_dropped,
        count(*) FILTER (fate IN ('invalid', 'repeated_key', 'unknown_product')) AS n_refused
    FROM declared LEFT JOIN fates USING (table_name)
    GROUP BY table_name
)
