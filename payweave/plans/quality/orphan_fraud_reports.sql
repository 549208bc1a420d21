WITH loose_ids AS (
    SELECT DISTINCT
        payment_id,
        is_payment,
        translate(trim(payment_id, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
            AS loose_id
    FROM (
        SELECT payment_id, true AS is_payment FROM payments
        UNION ALL
        SELECT payment_id, false FROM fraud_reports
    )
)
SELECT
    payment_id,
    count(*) OVER (PARTITION BY payment_id) AS report_count,
    fraud_type,
    fraud_reported_date,
    EXISTS (
        SELECT 1
        FROM loose_ids own JOIN loose_ids other USING (loose_id)
        WHERE own.payment_id = r.payment_id AND other.is_payment
    ) AS near_match
FROM ranked_reports r
ANTI JOIN payments USING (payment_id)
QUALIFY preference = 1
