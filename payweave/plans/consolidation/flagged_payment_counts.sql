SELECT
    count(*) FILTER (src_risk_flag > 0) AS src_flagged,
    count(*) FILTER (dest_risk_flag > 0) AS dest_flagged
FROM unified
