WITH sides AS (
    SELECT *, true AS sent, src_account_id AS account_id, src_risk_flag AS risk_flag FROM unified
    UNION ALL
    SELECT *, false, dest_account_id, dest_risk_flag FROM unified
)
SELECT
    account_id,
    count(*) FILTER (sent) AS sent_count,
    coalesce(sum(amount) FILTER (sent AND isfinite(amount)), 0) AS sent_amount,
    count(*) FILTER (sent AND fraud_flag) AS sent_frauds,
    count(DISTINCT dest_account_id) FILTER (sent) AS payee_count,
    count(*) FILTER (NOT sent) AS received_count,
    coalesce(sum(amount) FILTER (NOT sent AND isfinite(amount)), 0) AS received_amount,
    count(*) FILTER (NOT sent AND fraud_flag) AS received_frauds,
    count(DISTINCT src_account_id) FILTER (NOT sent) AS payer_count,
    min(timestamp) AS first_timestamp,
    max(timestamp) AS last_timestamp,
    risk_flag
FROM sides
WHERE account_id IS NOT NULL
GROUP BY account_id, risk_flag
