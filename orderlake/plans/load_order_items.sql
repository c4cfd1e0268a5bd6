SELECT * FROM core_items
