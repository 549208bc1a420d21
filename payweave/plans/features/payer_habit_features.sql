WITH features AS (
    SELECT
        arrival_seq,
        count(*) OVER earlier AS prior_count,
        (epoch_us(timestamp) - epoch_us(max(timestamp) OVER earlier)) / 1000000
            AS seconds_since_last,
        CASE WHEN dest_account_id IS NOT NULL THEN
            rank() OVER (PARTITION BY src_account_id, dest_account_id ORDER BY timestamp) = 1
        END AS new_payee,
        finite_amount / avg(finite_amount) FILTER (finite_amount > 0) OVER earlier AS amount_ratio
    FROM finite_payments
    WHERE src_account_id IS NOT NULL AND timestamp IS NOT NULL
    WINDOW earlier AS (
        PARTITION BY src_account_id ORDER BY timestamp RANGE UNBOUNDED PRECEDING EXCLUDE GROUP
    )
)
SELECT arrival_seq, features.* EXCLUDE (arrival_seq)
FROM payments LEFT JOIN features USING (arrival_seq)
