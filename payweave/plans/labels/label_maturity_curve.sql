WITH first_reports AS (
    SELECT payment_id, CAST(min(fraud_reported_date) AS DATE) AS reported_on
    FROM fraud_reports
    GROUP BY 1
)
SELECT
    CAST(date_trunc('week', timestamp) AS DATE) AS week_start,
    age_days,
    count(*) AS payment_count,
    count(*) FILTER (reported_on <= CAST(timestamp AS DATE) + age_days) AS fraud_count,
    100 * fraud_count / payment_count AS fraud_pct
FROM payments LEFT JOIN first_reports USING (payment_id),
    unnest([15, 30, 45, 60, 90]) ages (age_days)
WHERE CAST(timestamp AS DATE) + age_days < DATE '2025-07-01'
GROUP BY 1, 2
