SELECT
    count(*) AS total_rows,
    min(timestamp) AS first_timestamp,
    max(timestamp) AS last_timestamp,
    count(src_opening_date) AS src_matched,
    total_rows - src_matched AS src_missing,
    100 * src_matched / nullif(total_rows, 0) AS src_matched_pct,
    count(*) FILTER (src_risk_flag > 0) AS src_flagged,
    count(dest_opening_date) AS dest_matched,
    total_rows - dest_matched AS dest_missing,
    100 * dest_matched / nullif(total_rows, 0) AS dest_matched_pct,
    count(*) FILTER (dest_risk_flag > 0) AS dest_flagged,
    count(*) FILTER (fraud_flag) AS fraud_rows,
    100 * fraud_rows / nullif(total_rows, 0) AS fraud_pct
FROM unified
