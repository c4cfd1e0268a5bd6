SELECT raw.payment_id, raw.amount FROM typed_payments staged WHERE staged.amount = 0
