WITH parties AS (
    SELECT
        arrival_seq, timestamp, finite_amount,
        unnest(['src', 'dest']) AS role,
        unnest([src_account_id, dest_account_id]) AS account_id
    FROM finite_payments
)
SELECT
    p.arrival_seq, role, account_id,
    count(*) AS training_count,
    count(*) FILTER (h.arrival_seq < p.arrival_seq) AS serving_count,
    coalesce(sum(h.finite_amount), 0) AS training_amount,
    coalesce(sum(h.finite_amount) FILTER (h.arrival_seq < p.arrival_seq), 0) AS serving_amount
FROM parties p JOIN parties h USING (role, account_id)
WHERE h.timestamp >= p.timestamp - INTERVAL 7 DAY AND h.timestamp < p.timestamp
GROUP BY ALL
HAVING serving_count < training_count
