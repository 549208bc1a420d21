SELECT
    src_risk_flag,
    dest_risk_flag,
    count(*) AS payment_count,
    count(*) FILTER (fraud_flag) AS fraud_count,
    100 * fraud_count / payment_count AS fraud_pct
FROM unified
GROUP BY CUBE (src_risk_flag, dest_risk_flag)
HAVING count(*) > 0
