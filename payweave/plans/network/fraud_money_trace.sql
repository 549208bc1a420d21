WITH RECURSIVE usable AS (
    SELECT *
    FROM payments
    WHERE src_account_id IS NOT NULL AND dest_account_id IS NOT NULL AND timestamp IS NOT NULL
),
reached (arrival_seq, hops, origin_seq) USING KEY (arrival_seq) AS (
    SELECT arrival_seq, 0, arrival_seq FROM usable SEMI JOIN fraud_reports USING (payment_id)
    UNION ALL
    SELECT o.arrival_seq, min(r.hops) + 1, min(r.origin_seq)
    FROM reached r
    JOIN usable i ON i.arrival_seq = r.arrival_seq
    JOIN usable o
        ON o.src_account_id = i.dest_account_id
        AND o.timestamp > i.timestamp
        AND o.timestamp <= i.timestamp + INTERVAL 24 HOUR
    ANTI JOIN recurring.reached seen ON seen.arrival_seq = o.arrival_seq
    GROUP BY 1
)
SELECT arrival_seq, payment_id, dest_account_id, hops, origin_seq
FROM reached JOIN usable USING (arrival_seq)
