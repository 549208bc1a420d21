SELECT arrival_seq, payment_id, fraud_flag FROM unified
