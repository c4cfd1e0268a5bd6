SELECT row_no, status_history_id, status, reason
FROM checked_history
WHERE 'reason:status_reason' IN broken
