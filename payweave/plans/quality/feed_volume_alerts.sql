WITH active AS (
    SELECT feed, CAST(received_at AS DATE) AS day, count(*) AS n
    FROM (
        SELECT 'payments' AS feed, received_at FROM payments
        UNION ALL
        SELECT 'risk_batches', received_at FROM risk_batches
        UNION ALL
        SELECT 'fraud_reports', received_at FROM fraud_reports
    )
    GROUP BY ALL
),
calendar AS (
    SELECT feed, CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day
    FROM active
    GROUP BY feed
),
days AS (
    SELECT
        c.feed,
        c.day AS received_date,
        coalesce(max(a.n) FILTER (a.day = c.day), 0) AS row_count,
        CAST(c.day - max(a.day) AS INT) AS days_stale,
        (list(a.n ORDER BY a.day DESC) FILTER (a.day < c.day))[1:7] AS earlier
    FROM calendar c
    JOIN active a ON a.feed = c.feed AND a.day <= c.day
    GROUP BY c.feed, c.day
)
SELECT
    * EXCLUDE (earlier),
    CASE WHEN len(earlier) = 7 THEN list_sort(earlier)[4] END AS baseline,
    CASE
        WHEN row_count = 0 THEN 'silent'
        WHEN baseline IS NULL THEN 'new'
        WHEN row_count < baseline / 2 THEN 'low'
        WHEN row_count > baseline * 2 THEN 'high'
        ELSE 'normal'
    END AS status
FROM days
