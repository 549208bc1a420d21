SELECT
    absent_feed,
    u.* REPLACE (
        CASE WHEN has_accounts THEN src_opening_date END AS src_opening_date,
        CASE WHEN has_accounts THEN dest_opening_date END AS dest_opening_date,
        CASE WHEN has_risk THEN src_risk_flag ELSE 0 END AS src_risk_flag,
        CASE WHEN has_risk THEN dest_risk_flag ELSE 0 END AS dest_risk_flag,
        has_fraud AND fraud_flag AS fraud_flag,
        CASE WHEN has_fraud THEN fraud_type END AS fraud_type,
        CASE WHEN has_fraud THEN fraud_reported_date END AS fraud_reported_date
    )
FROM unified u, (
    VALUES
        ('accounts', false, true, true),
        ('risk', true, false, true),
        ('fraud', true, true, false),
        ('all', false, false, false)
) cases (absent_feed, has_accounts, has_risk, has_fraud)
