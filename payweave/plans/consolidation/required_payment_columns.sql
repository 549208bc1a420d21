SELECT payment_id, src_account_id, dest_account_id, payment_reference, amount, timestamp
FROM payments
