SELECT payment_id, fraud_type, fraud_reported_date, true AS fraud_flag
FROM fraud_reports
WHERE fraud_reported_date <= TIMESTAMP '2025-07-01'
