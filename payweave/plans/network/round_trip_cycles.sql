WITH legs AS (
    SELECT DISTINCT src_account_id AS payer, dest_account_id AS payee, timestamp
    FROM payments
    WHERE src_account_id <> dest_account_id
)
SELECT
    ab.payer AS account_a,
    bc.payer AS account_b,
    ca.payer AS account_c,
    min(ab.timestamp) AS first_started_at
FROM legs ab
JOIN legs bc
    ON bc.payer = ab.payee
    AND bc.timestamp > ab.timestamp
    AND bc.timestamp < ab.timestamp + INTERVAL 72 HOUR
JOIN legs ca
    ON ca.payer = bc.payee
    AND ca.payee = ab.payer
    AND ca.timestamp > bc.timestamp
    AND ca.timestamp <= ab.timestamp + INTERVAL 72 HOUR
GROUP BY ALL
