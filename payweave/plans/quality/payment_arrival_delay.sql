WITH delays AS (
    SELECT
        CAST(received_at AS DATE) AS received_date,
        (epoch_us(received_at) - epoch_us(timestamp)) / 1000000 AS delay,
        timestamp < max(timestamp) OVER (ORDER BY arrival_seq) AS overtaken
    FROM payments
    WHERE timestamp IS NOT NULL
)
SELECT
    received_date,
    count(*) AS payment_count,
    list(delay ORDER BY delay)[(50 * count(*) + 99) // 100] AS p50_seconds,
    list(delay ORDER BY delay)[(99 * count(*) + 99) // 100] AS p99_seconds,
    max(delay) AS max_seconds,
    count(*) FILTER (delay > 900) AS late_count,
    count(*) FILTER (overtaken) AS out_of_order_count
FROM delays
GROUP BY 1
