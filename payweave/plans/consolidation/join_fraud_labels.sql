SELECT
    p.* EXCLUDE (chunk_id, received_at),
    l.fraud_type,
    l.fraud_reported_date,
    l.payment_id IS NOT NULL AS fraud_flag
FROM payments p
LEFT JOIN latest_reports l ON l.payment_id = p.payment_id
