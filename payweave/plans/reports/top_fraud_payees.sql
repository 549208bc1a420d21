WITH payees AS (
    SELECT
        CAST(date_trunc('month', timestamp) AS DATE) AS month_start,
        dest_account_id,
        count(DISTINCT payment_id) AS fraud_count,
        count(DISTINCT src_account_id) AS payer_count,
        dest_risk_flag AS risk_flag
    FROM unified
    WHERE fraud_flag AND dest_account_id IS NOT NULL AND timestamp IS NOT NULL
    GROUP BY ALL
)
SELECT
    month_start,
    CAST(row_number() OVER (
        PARTITION BY month_start ORDER BY fraud_count DESC, payer_count DESC, dest_account_id
    ) AS INT) AS position,
    * EXCLUDE (month_start)
FROM payees
QUALIFY position <= 20
