WITH usable AS (
    SELECT *
    FROM payments
    WHERE src_account_id <> dest_account_id AND isfinite(amount) AND amount > 0
)
SELECT
    o.arrival_seq AS out_seq,
    i.arrival_seq AS in_seq,
    o.src_account_id AS account_id,
    i.amount AS in_amount,
    o.amount AS out_amount
FROM usable o
JOIN usable i
    ON i.dest_account_id = o.src_account_id
    AND i.timestamp < o.timestamp
    AND i.timestamp >= o.timestamp - INTERVAL 24 HOUR
    AND o.amount BETWEEN CAST(0.9 AS DOUBLE) * i.amount AND i.amount
QUALIFY row_number() OVER (PARTITION BY out_seq ORDER BY i.timestamp DESC, in_seq DESC) = 1
