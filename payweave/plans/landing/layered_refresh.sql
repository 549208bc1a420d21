WITH good AS (SELECT * FROM landed_lines WHERE reason IS NULL),
dates AS (
    SELECT account_id, time_value
    FROM good
    WHERE feed = 'accounts'
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY line_id DESC) = 1
),
flags AS (SELECT account_id, max(flag) AS flag FROM good WHERE feed = 'risk' GROUP BY 1),
reports AS (
    SELECT payment_id, fraud_type, time_value
    FROM good
    WHERE feed = 'fraud'
    QUALIFY row_number() OVER (
        PARTITION BY payment_id ORDER BY time_value DESC NULLS LAST, fraud_type DESC NULLS LAST
    ) = 1
)
SELECT
    p.line_id, p.payment_id, p.src_account_id, p.dest_account_id, p.payment_reference,
    p.number_value AS amount,
    p.time_value AS timestamp,
    sa.time_value AS src_opening_date,
    da.time_value AS dest_opening_date,
    coalesce(sr.flag, 0) AS src_risk_flag,
    coalesce(dr.flag, 0) AS dest_risk_flag,
    l.payment_id IS NOT NULL AS fraud_flag,
    l.fraud_type,
    l.time_value AS fraud_reported_date
FROM good p
LEFT JOIN dates sa ON sa.account_id = p.src_account_id
LEFT JOIN dates da ON da.account_id = p.dest_account_id
LEFT JOIN flags sr ON sr.account_id = p.src_account_id
LEFT JOIN flags dr ON dr.account_id = p.dest_account_id
LEFT JOIN reports l ON l.payment_id = p.payment_id
WHERE p.feed = 'payments'
