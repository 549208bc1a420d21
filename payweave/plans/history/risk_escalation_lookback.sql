WITH confirmed AS (
    SELECT account_id, min(received_at) AS confirmed_at FROM batch_flags WHERE flag = 2 GROUP BY 1
),
parties AS (
    SELECT *, 'src' AS role, src_account_id AS account_id, dest_account_id AS counterparty_id
    FROM payments
    UNION ALL
    SELECT *, 'dest', dest_account_id, src_account_id FROM payments
)
SELECT arrival_seq, role, account_id, confirmed_at, counterparty_id, payment_id, amount, timestamp
FROM parties JOIN confirmed USING (account_id)
WHERE timestamp >= confirmed_at - INTERVAL 30 DAY AND timestamp < confirmed_at
