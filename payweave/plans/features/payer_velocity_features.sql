WITH features AS (
    SELECT
        arrival_seq,
        count(*) OVER past_hour AS count_1h,
        coalesce(sum(finite_amount) OVER past_hour, 0) AS amount_1h,
        count(*) OVER past_day AS count_24h,
        coalesce(sum(finite_amount) OVER past_day, 0) AS amount_24h,
        count(*) OVER past_week AS count_7d,
        coalesce(sum(finite_amount) OVER past_week, 0) AS amount_7d
    FROM finite_payments
    WHERE src_account_id IS NOT NULL AND timestamp IS NOT NULL
    WINDOW
        payer AS (PARTITION BY src_account_id ORDER BY timestamp),
        past_hour AS (payer RANGE INTERVAL 1 HOUR PRECEDING EXCLUDE GROUP),
        past_day AS (payer RANGE INTERVAL 24 HOUR PRECEDING EXCLUDE GROUP),
        past_week AS (payer RANGE INTERVAL 7 DAY PRECEDING EXCLUDE GROUP)
)
SELECT arrival_seq, features.* EXCLUDE (arrival_seq)
FROM payments LEFT JOIN features USING (arrival_seq)
