WITH levels AS (
    SELECT
        account_id,
        received_at,
        max(flag) OVER (PARTITION BY account_id ORDER BY received_at) AS risk_flag
    FROM batch_flags
    WHERE account_id IS NOT NULL
)
SELECT
    account_id,
    risk_flag,
    min(received_at) AS valid_from,
    lead(valid_from) OVER (PARTITION BY account_id ORDER BY risk_flag) AS valid_to
FROM levels
GROUP BY account_id, risk_flag
