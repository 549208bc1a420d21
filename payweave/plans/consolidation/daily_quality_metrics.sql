SELECT
    CAST(timestamp AS DATE) AS payment_date,
    count(*) AS payment_count,
    coalesce(sum(amount) FILTER (isfinite(amount)), 0) AS amount_sum,
    100 * count(src_opening_date) / count(*) AS src_matched_pct,
    100 * count(dest_opening_date) / count(*) AS dest_matched_pct,
    100 * count(*) FILTER (src_risk_flag > 0) / count(*) AS src_flagged_pct,
    100 * count(*) FILTER (dest_risk_flag > 0) / count(*) AS dest_flagged_pct,
    100 * count(*) FILTER (fraud_flag) / count(*) AS fraud_pct
FROM unified
GROUP BY 1
