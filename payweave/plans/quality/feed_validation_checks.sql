WITH checked AS (
    SELECT
        'payments' AS feed,
        payment_id AS id,
        src_account_id IS NULL OR dest_account_id IS NULL
            OR amount IS NULL OR timestamp IS NULL AS fails
    FROM payments
    UNION ALL
    SELECT 'accounts', account_id, opening_date IS NULL FROM accounts
    UNION ALL
    SELECT feed, account_id, NOT is_valid FROM risk_rows
    UNION ALL
    SELECT 'fraud_reports', payment_id, fraud_reported_date IS NULL FROM fraud_reports
),
results AS (
    SELECT
        feed,
        unnest(['null_key', 'repeated_key', own_check]) AS check_name,
        count(fails) AS checked_rows,
        unnest([
            count(fails) - count(id), count(id) - count(DISTINCT id), count(*) FILTER (fails)
        ]) AS failed_rows
    FROM (
        VALUES
            ('payments', 'incomplete'),
            ('accounts', 'null_date'),
            ('risk_feed', 'invalid_flag'),
            ('fraud_reports', 'null_date')
    ) feeds (feed, own_check)
    LEFT JOIN checked USING (feed)
    GROUP BY feed, own_check
)
SELECT *, failed_rows = 0 AS passed FROM results
