SELECT * FROM core_payments
