SELECT
    payment_id,
    count(*) AS row_count,
    count(DISTINCT (src_account_id, dest_account_id, payment_reference, amount, timestamp))
        AS version_count,
    min(arrival_seq) AS first_seq,
    max(arrival_seq) AS last_seq,
    first(amount ORDER BY arrival_seq) AS first_amount,
    last(amount ORDER BY arrival_seq) AS last_amount
FROM payments
WHERE payment_id IS NOT NULL
GROUP BY 1
HAVING count(*) > 1
