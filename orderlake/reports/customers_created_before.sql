SELECT full_name, created_at FROM core_customers WHERE year(created_at) < 2026
