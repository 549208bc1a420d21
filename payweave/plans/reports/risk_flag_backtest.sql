WITH parties AS (
    SELECT
        arrival_seq, timestamp, fraud_flag,
        unnest([src_account_id, dest_account_id]) AS account_id
    FROM unified
    WHERE timestamp IS NOT NULL
),
flagged AS (
    SELECT
        fraud_flag,
        coalesce(max(flag) FILTER (received_at <= timestamp), 0) AS known_flag,
        coalesce(max(flag), 0) AS final_flag
    FROM parties LEFT JOIN batch_flags USING (account_id)
    GROUP BY arrival_seq, fraud_flag
),
alerts AS (
    SELECT
        basis, threshold, fraud_flag,
        CASE basis WHEN 'at_payment' THEN known_flag ELSE final_flag END >= threshold AS alert
    FROM (
        VALUES ('at_payment', 1), ('at_payment', 2), ('hindsight', 1), ('hindsight', 2)
    ) tests (basis, threshold)
    LEFT JOIN flagged ON true
)
SELECT
    basis,
    threshold,
    count(*) FILTER (alert AND fraud_flag) AS true_positives,
    count(*) FILTER (alert AND NOT fraud_flag) AS false_positives,
    count(*) FILTER (NOT alert AND fraud_flag) AS false_negatives,
    count(*) FILTER (NOT alert AND NOT fraud_flag) AS true_negatives,
    true_positives / nullif(true_positives + false_positives, 0) AS precision,
    true_positives / nullif(true_positives + false_negatives, 0) AS recall
FROM alerts
GROUP BY 1, 2
