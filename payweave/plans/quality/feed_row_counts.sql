SELECT 'payments' AS feed, count(*) AS raw_rows, count(*) AS kept_rows FROM payments
UNION ALL
SELECT 'accounts', count(*), (SELECT count(*) FROM account_dates) FROM accounts
UNION ALL
SELECT 'risk_feed', count(*), (SELECT count(*) FROM account_flags) FROM risk_feed
UNION ALL
SELECT 'fraud_reports', count(*), (SELECT count(*) FROM latest_reports) FROM fraud_reports
