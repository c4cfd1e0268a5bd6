SELECT * FROM core_history
