WITH RECURSIVE listed AS (
    SELECT snapshot_at, account_id FROM snapshot_dates WHERE account_id IS NOT NULL
),
sizes AS (
    SELECT snapshot_at, count(account_id) AS size, row_number() OVER (ORDER BY snapshot_at) AS turn
    FROM snapshot_dates
    GROUP BY 1
),
shared AS (
    SELECT a.snapshot_at, b.snapshot_at AS baseline_at, count(*) AS size
    FROM listed a JOIN listed b USING (account_id)
    GROUP BY 1, 2
),
verdicts(turn, snapshot_at, baseline_at, account_count, added_count, lost_count, published) AS (
    SELECT turn, snapshot_at, NULL::TIMESTAMP, size, size, 0::BIGINT, true FROM sizes WHERE turn = 1
    UNION ALL
    SELECT
        s.turn, s.snapshot_at, b.snapshot_at, s.size,
        s.size - coalesce(c.size, 0),
        b.size - coalesce(c.size, 0),
        10 * (b.size - coalesce(c.size, 0)) <= b.size
    FROM verdicts v
    JOIN sizes s ON s.turn = v.turn + 1
    JOIN sizes b ON b.snapshot_at = if(v.published, v.snapshot_at, v.baseline_at)
    LEFT JOIN shared c ON c.snapshot_at = s.snapshot_at AND c.baseline_at = b.snapshot_at
),
lost AS (
    SELECT v.snapshot_at, l.account_id FROM verdicts v JOIN listed l ON l.snapshot_at = v.baseline_at
    EXCEPT
    FROM listed
),
exposed AS (
    SELECT snapshot_at, count(DISTINCT arrival_seq) AS payments
    FROM (
        SELECT arrival_seq, received_at, unnest([src_account_id, dest_account_id]) AS account_id
        FROM payments
    )
    JOIN lost USING (account_id)
    WHERE received_at < snapshot_at
    GROUP BY 1
)
SELECT
    snapshot_at, baseline_at, account_count, added_count, lost_count,
    coalesce(exposed.payments, 0) AS exposed_payments,
    published
FROM verdicts LEFT JOIN exposed USING (snapshot_at)
