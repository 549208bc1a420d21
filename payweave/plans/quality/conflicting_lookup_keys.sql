SELECT *
FROM (
    SELECT
        'accounts' AS feed,
        account_id AS lookup_key,
        count(*) AS row_count,
        count(DISTINCT row(opening_date)) AS value_count
    FROM accounts
    GROUP BY 2
    UNION ALL
    SELECT 'risk_feed', account_id, count(*), count(DISTINCT flag)
    FROM risk_rows
    WHERE feed = 'risk_feed'
    GROUP BY 2
    UNION ALL
    SELECT 'fraud_reports', payment_id, count(*), count(DISTINCT (fraud_type, fraud_reported_date))
    FROM fraud_reports
    GROUP BY 2
)
WHERE lookup_key IS NOT NULL AND value_count > 1
