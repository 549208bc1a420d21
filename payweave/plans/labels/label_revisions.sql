WITH histories AS (
    SELECT
        list(fraud_type ORDER BY fraud_reported_date, fraud_type NULLS FIRST) AS types,
        CAST(max(fraud_reported_date) AS DATE) - CAST(min(fraud_reported_date) AS DATE) AS days
    FROM (SELECT DISTINCT payment_id, fraud_type, fraud_reported_date FROM fraud_reports)
    WHERE payment_id IS NOT NULL AND fraud_reported_date IS NOT NULL
    GROUP BY payment_id
    HAVING count(*) > 1
)
SELECT
    types[1] AS first_type,
    types[-1] AS last_type,
    count(*) AS payment_count,
    avg(days) AS mean_days
FROM histories
GROUP BY ALL
