SELECT feed, flag_text AS risk_flag, count(*) AS row_count
FROM risk_rows
WHERE NOT is_valid
GROUP BY ALL
