SELECT
    count(*) FILTER (fraud_flag) AS fraud_rows,
    100 * fraud_rows / nullif(count(*), 0) AS fraud_pct
FROM unified
