SELECT table_name, row_no, raw_id, fate,
    fate IN ('invalid', 'repeated_key', 'unknown_product') AS refused
FROM fates
WHERE fate <> 'loaded'
