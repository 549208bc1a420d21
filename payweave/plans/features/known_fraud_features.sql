WITH frauds AS (
    SELECT payment_id, src_account_id, dest_account_id, min(fraud_reported_date) AS known_at
    FROM payments JOIN fraud_reports USING (payment_id)
    GROUP BY ALL
)
SELECT
    arrival_seq,
    CASE WHEN src_account_id IS NOT NULL AND timestamp IS NOT NULL THEN (
        SELECT count(DISTINCT f.payment_id)
        FROM frauds f
        WHERE f.src_account_id = p.src_account_id
            AND f.known_at <= p.timestamp
            AND f.payment_id IS DISTINCT FROM p.payment_id
    ) END AS src_known_frauds,
    CASE WHEN dest_account_id IS NOT NULL AND timestamp IS NOT NULL THEN (
        SELECT count(DISTINCT f.payment_id)
        FROM frauds f
        WHERE f.dest_account_id = p.dest_account_id
            AND f.known_at <= p.timestamp
            AND f.payment_id IS DISTINCT FROM p.payment_id
    ) END AS dest_known_frauds
FROM payments p
