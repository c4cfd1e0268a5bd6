SELECT customer_id, is_active, deleted_at
FROM checked_customers
WHERE 'deleted_at:soft_delete' IN broken
