WITH cases AS (
    SELECT timestamp, finite_amount, fraud_type
    FROM finite_payments JOIN latest_reports USING (payment_id)
    QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY arrival_seq) = 1
)
SELECT
    CAST(date_trunc('month', timestamp) AS DATE) AS month_start,
    fraud_type,
    count(*) AS case_count,
    coalesce(sum(finite_amount), 0) AS loss_amount,
    max(finite_amount) AS max_amount
FROM cases
GROUP BY 1, 2
