WITH first_reports AS (
    SELECT payment_id, CAST(min(fraud_reported_date) AS DATE) AS reported_on
    FROM fraud_reports
    WHERE fraud_reported_date < TIMESTAMP '2025-07-01'
    GROUP BY 1
),
lags AS (
    SELECT
        CAST(timestamp AS DATE) AS payment_date,
        DATE '2025-06-30' - payment_date AS age_days,
        reported_on - payment_date AS lag_days
    FROM payments LEFT JOIN first_reports USING (payment_id)
    WHERE timestamp < TIMESTAMP '2025-07-01'
),
days AS (
    SELECT
        payment_date,
        age_days,
        count(*) AS payment_count,
        count(*) FILTER (lag_days <= 60) AS reported_count
    FROM lags
    GROUP BY ALL
),
rates AS (
    SELECT
        * EXCLUDE (age_days),
        (SELECT count(*) FROM lags m
         WHERE m.age_days >= 60 AND m.lag_days <= 60 AND m.lag_days > d.age_days)
            / (SELECT nullif(count(*), 0) FROM lags m WHERE m.age_days >= 60) AS pending_rate
    FROM days d
)
SELECT *, reported_count + pending_rate * payment_count AS expected_count FROM rates
