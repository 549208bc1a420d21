WITH parties AS (
    SELECT src_account_id AS account_id, true AS sent FROM payments
    UNION ALL
    SELECT dest_account_id, false FROM payments
),
loose_ids AS (
    SELECT DISTINCT
        account_id,
        listed,
        translate(trim(account_id, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
            AS loose_id
    FROM (
        SELECT account_id, true AS listed FROM accounts
        UNION ALL
        SELECT account_id, false FROM parties
    )
)
SELECT
    account_id,
    CASE
        WHEN account_id IN (SELECT account_id FROM accounts) THEN 'null_date'
        WHEN account_id IN (
            SELECT account_id FROM loose_ids QUALIFY bool_or(listed) OVER (PARTITION BY loose_id)
        ) THEN 'near_match'
        ELSE 'not_listed'
    END AS cause,
    count(*) FILTER (sent) AS sent_count,
    count(*) FILTER (NOT sent) AS received_count
FROM parties
LEFT JOIN account_dates USING (account_id)
WHERE account_id IS NOT NULL AND opening_date IS NULL
GROUP BY account_id
