-- Builds the whole table at each of the three times and compares each version with the one before.
WITH builds AS (
    SELECT
        built_at,
        (SELECT max(snapshot_at) FROM account_snapshots WHERE snapshot_at < built_at) AS snapshot_at
    FROM generate_series(
        TIMESTAMP '2025-06-30 20:00:00', TIMESTAMP '2025-07-02 20:00:00', INTERVAL 1 DAY
    ) days (built_at)
),
flags AS (
    SELECT built_at, account_id, max(flag) AS flag
    FROM builds JOIN batch_flags ON received_at < built_at
    GROUP BY ALL
),
reports AS (
    SELECT built_at, payment_id, fraud_type, fraud_reported_date
    FROM builds JOIN ranked_reports ON received_at < built_at
    QUALIFY preference = min(preference) OVER (PARTITION BY built_at, payment_id)
),
versions AS (
    SELECT
        b.built_at,
        p.arrival_seq,
        CAST(p.timestamp AS DATE) AS payment_date,
        row(
            sa.opening_date, da.opening_date, coalesce(sr.flag, 0), coalesce(dr.flag, 0),
            l.payment_id, l.fraud_type, l.fraud_reported_date
        ) AS context
    FROM builds b
    JOIN payments p ON p.received_at < b.built_at
    LEFT JOIN snapshot_dates sa
        ON sa.snapshot_at = b.snapshot_at AND sa.account_id = p.src_account_id
    LEFT JOIN snapshot_dates da
        ON da.snapshot_at = b.snapshot_at AND da.account_id = p.dest_account_id
    LEFT JOIN flags sr ON sr.built_at = b.built_at AND sr.account_id = p.src_account_id
    LEFT JOIN flags dr ON dr.built_at = b.built_at AND dr.account_id = p.dest_account_id
    LEFT JOIN reports l ON l.built_at = b.built_at AND l.payment_id = p.payment_id
)
SELECT
    n.built_at AS refreshed_at,
    n.payment_date,
    count(*) - count(o.arrival_seq) AS inserted,
    count(o.arrival_seq) FILTER (o.context IS DISTINCT FROM n.context) AS updated,
    count(*) - inserted - updated AS unchanged,
    inserted + updated > 0 AS rewritten
FROM versions n
LEFT JOIN versions o ON o.arrival_seq = n.arrival_seq AND o.built_at = n.built_at - INTERVAL 1 DAY
WHERE n.built_at > TIMESTAMP '2025-06-30 20:00:00'
GROUP BY 1, 2
