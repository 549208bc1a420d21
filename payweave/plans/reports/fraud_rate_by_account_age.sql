WITH ages AS (
    SELECT
        fraud_flag,
        unnest(['src', 'dest']) AS role,
        CAST(timestamp AS DATE) - CAST(unnest([src_opening_date, dest_opening_date]) AS DATE)
            AS age_days
    FROM unified
)
SELECT
    role,
    CASE
        WHEN age_days >= 365 THEN '365+'
        WHEN age_days >= 90 THEN '90-364'
        WHEN age_days >= 30 THEN '30-89'
        WHEN age_days >= 0 THEN '0-29'
        WHEN age_days < 0 THEN 'negative'
        ELSE 'unknown'
    END AS age_band,
    count(*) AS payment_count,
    count(*) FILTER (fraud_flag) AS fraud_count,
    100 * fraud_count / payment_count AS fraud_pct
FROM ages
GROUP BY 1, 2
