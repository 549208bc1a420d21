WITH cases AS (
    SELECT fraud_type, CAST(fraud_reported_date AS DATE) - CAST(timestamp AS DATE) AS lag_days
    FROM payments JOIN fraud_reports USING (payment_id)
    WHERE timestamp IS NOT NULL AND fraud_reported_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY payment_id ORDER BY fraud_reported_date, fraud_type DESC NULLS LAST, timestamp
    ) = 1
),
types AS (
    SELECT
        fraud_type,
        count(*) AS case_count,
        list(CAST(lag_days AS INT) ORDER BY lag_days) AS lags,
        count(*) FILTER (lag_days BETWEEN 30 AND 60) AS expected_count
    FROM cases
    GROUP BY 1
)
SELECT
    fraud_type,
    case_count,
    lags[1] AS min_days,
    lags[(50 * case_count + 99) // 100] AS p50_days,
    lags[(90 * case_count + 99) // 100] AS p90_days,
    lags[-1] AS max_days,
    expected_count
FROM types
