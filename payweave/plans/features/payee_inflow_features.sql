WITH features AS (
    SELECT
        arrival_seq,
        count(*) OVER past_week AS count_7d,
        count(DISTINCT src_account_id) OVER past_week AS payers_7d,
        coalesce(sum(finite_amount) OVER past_week, 0) AS amount_7d
    FROM finite_payments
    WHERE dest_account_id IS NOT NULL AND timestamp IS NOT NULL
    WINDOW past_week AS (
        PARTITION BY dest_account_id
        ORDER BY timestamp
        RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING
    )
)
SELECT arrival_seq, features.* EXCLUDE (arrival_seq)
FROM payments LEFT JOIN features USING (arrival_seq)
