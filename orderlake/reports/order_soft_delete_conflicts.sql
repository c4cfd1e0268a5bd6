SELECT order_id, is_active, deleted_at FROM checked_orders WHERE 'deleted_at:soft_delete' IN broken
