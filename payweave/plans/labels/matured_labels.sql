SELECT
    p.arrival_seq,
    p.payment_id,
    p.amount,
    p.timestamp,
    (SELECT coalesce(max(flag), 0) FROM batch_flags r
     WHERE r.account_id = p.src_account_id AND r.received_at <= p.timestamp) AS src_risk_flag,
    (SELECT coalesce(max(flag), 0) FROM batch_flags r
     WHERE r.account_id = p.dest_account_id AND r.received_at <= p.timestamp) AS dest_risk_flag,
    l.payment_id IS NOT NULL AS fraud_flag,
    l.fraud_type
FROM payments p
LEFT JOIN due_reports l ON l.payment_id = p.payment_id
WHERE p.timestamp <= TIMESTAMP '2025-05-02'
