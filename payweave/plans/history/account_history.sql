WITH calendar AS (
    SELECT
        snapshot_at,
        row_number() OVER (ORDER BY snapshot_at) AS n,
        lead(snapshot_at) OVER (ORDER BY snapshot_at) AS next_at
    FROM (SELECT DISTINCT snapshot_at FROM account_snapshots)
),
runs AS (
    SELECT *, n - row_number() OVER (PARTITION BY account_id, opening_date ORDER BY n) AS run
    FROM snapshot_dates JOIN calendar USING (snapshot_at)
    WHERE account_id IS NOT NULL
)
SELECT
    account_id, opening_date, min(snapshot_at) AS valid_from, last(next_at ORDER BY n) AS valid_to
FROM runs
GROUP BY account_id, opening_date, run
