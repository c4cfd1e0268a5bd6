WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload,
        min(page_id) OVER (PARTITION BY coalesce(html, '')) AS first_id
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_sha1,
    if(page_id = first_id, 'response', 'revisit') AS record_type,
    nullif(first_id, page_id) AS refers_to
FROM payloads
