WITH pairs AS (
    SELECT snapshot_at, lag(snapshot_at) OVER (ORDER BY snapshot_at) AS previous_at
    FROM (SELECT DISTINCT snapshot_at FROM account_snapshots)
    QUALIFY previous_at IS NOT NULL
),
earlier AS (
    SELECT p.snapshot_at, account_id, opening_date
    FROM pairs p JOIN snapshot_dates s ON s.snapshot_at = p.previous_at
),
later AS (SELECT s.* FROM pairs JOIN snapshot_dates s USING (snapshot_at))
SELECT
    snapshot_at,
    account_id,
    CASE
        WHEN earlier.account_id IS NULL THEN 'added'
        WHEN later.account_id IS NULL THEN 'removed'
        WHEN earlier.opening_date IS DISTINCT FROM later.opening_date THEN 'changed'
    END AS change,
    earlier.opening_date AS old_opening_date,
    later.opening_date AS new_opening_date
FROM earlier FULL JOIN later USING (snapshot_at, account_id)
WHERE account_id IS NOT NULL AND change IS NOT NULL
