WITH seen AS (
    SELECT
        p.*,
        (SELECT max(snapshot_at) FROM (SELECT DISTINCT snapshot_at FROM account_snapshots)
         WHERE snapshot_at <= p.timestamp) AS snapshot_at,
        (SELECT coalesce(max(flag), 0) FROM batch_flags r
         WHERE r.account_id = p.src_account_id AND r.received_at <= p.timestamp) AS src_risk_flag,
        (SELECT coalesce(max(flag), 0) FROM batch_flags r
         WHERE r.account_id = p.dest_account_id AND r.received_at <= p.timestamp) AS dest_risk_flag
    FROM payments p
),
today AS (SELECT account_id, max(flag) AS flag FROM batch_flags GROUP BY 1)
SELECT
    arrival_seq,
    payment_id,
    sa.opening_date AS src_opening_date,
    da.opening_date AS dest_opening_date,
    src_risk_flag,
    dest_risk_flag,
    coalesce(sr.flag, 0) > src_risk_flag OR coalesce(dr.flag, 0) > dest_risk_flag AS raised_later
FROM seen p
LEFT JOIN snapshot_dates sa ON sa.snapshot_at = p.snapshot_at AND sa.account_id = src_account_id
LEFT JOIN snapshot_dates da ON da.snapshot_at = p.snapshot_at AND da.account_id = dest_account_id
LEFT JOIN today sr ON sr.account_id = src_account_id
LEFT JOIN today dr ON dr.account_id = dest_account_id
