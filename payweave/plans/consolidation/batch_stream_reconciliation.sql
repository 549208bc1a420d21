WITH newest AS (
    SELECT * FROM snapshot_dates WHERE snapshot_at = (SELECT max(snapshot_at) FROM snapshot_dates)
),
flags AS (SELECT account_id, max(flag) AS flag FROM batch_flags GROUP BY 1)
SELECT
    u.arrival_seq,
    u.payment_id,
    u.src_opening_date IS DISTINCT FROM sa.opening_date
        OR u.dest_opening_date IS DISTINCT FROM da.opening_date AS opening_differs,
    u.src_risk_flag <> coalesce(sr.flag, 0)
        OR u.dest_risk_flag <> coalesce(dr.flag, 0) AS risk_differs,
    u.fraud_flag <> (l.payment_id IS NOT NULL)
        OR u.fraud_type IS DISTINCT FROM l.fraud_type
        OR u.fraud_reported_date IS DISTINCT FROM l.fraud_reported_date AS label_differs
FROM unified u
LEFT JOIN newest sa ON sa.account_id = u.src_account_id
LEFT JOIN newest da ON da.account_id = u.dest_account_id
LEFT JOIN flags sr ON sr.account_id = u.src_account_id
LEFT JOIN flags dr ON dr.account_id = u.dest_account_id
LEFT JOIN due_reports l ON l.payment_id = u.payment_id
WHERE opening_differs OR risk_differs OR label_differs
