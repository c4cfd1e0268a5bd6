-- Core holds only phones of '+5959' and eight digits, so the first of those digits decides.
SELECT customer_id, full_name, phone FROM core_customers WHERE phone[6] < '6'
