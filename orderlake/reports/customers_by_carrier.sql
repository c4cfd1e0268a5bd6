-- Core holds only phones of thirteen characters, so the first six decide.
SELECT full_name, phone FROM core_customers WHERE starts_with(phone, '+59596')
