WITH amounts AS (
    SELECT CAST(date_trunc('month', timestamp) AS DATE) AS month_start, amount
    FROM payments
    WHERE timestamp IS NOT NULL AND isfinite(amount)
),
baseline AS (
    SELECT list(amount ORDER BY amount) AS sorted
    FROM amounts
    WHERE month_start = (SELECT min(month_start) FROM amounts)
),
deciles AS (
    SELECT list_transform(range(1, 10), lambda k: sorted[(k * len(sorted) + 9) // 10]) AS cuts
    FROM baseline
),
shares AS (
    SELECT
        month_start,
        bin,
        count(*) AS payment_count,
        (count(*) FILTER (len(list_filter(cuts, lambda cut: cut < amount)) = bin) + 1)
            / (count(*) + 10) AS p,
        first(p) OVER (PARTITION BY bin ORDER BY month_start) AS b
    FROM amounts, deciles, range(10) bins (bin)
    GROUP BY month_start, bin
)
SELECT month_start, payment_count, sum((p - b) * ln(p / b) ORDER BY bin) AS psi
FROM shares
GROUP BY ALL
