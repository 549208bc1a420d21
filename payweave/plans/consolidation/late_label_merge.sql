WITH early AS (
    SELECT *
    FROM ranked_reports
    WHERE received_at < TIMESTAMP '2025-06-01'
    QUALIFY preference = min(preference) OVER (PARTITION BY payment_id)
)
SELECT
    p.arrival_seq,
    p.payment_id,
    CASE WHEN o.payment_id IS NULL THEN 'labelled' ELSE 'revised' END AS change,
    o.fraud_type AS old_fraud_type,
    o.fraud_reported_date AS old_reported_date,
    n.fraud_type AS new_fraud_type,
    n.fraud_reported_date AS new_reported_date
FROM payments p
JOIN latest_reports n ON n.payment_id = p.payment_id
LEFT JOIN early o ON o.payment_id = p.payment_id
WHERE o.payment_id IS NULL
    OR o.fraud_type IS DISTINCT FROM n.fraud_type
    OR o.fraud_reported_date IS DISTINCT FROM n.fraud_reported_date
