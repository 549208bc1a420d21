SELECT file_id, account_id, max(flag) AS risk_flag
FROM faultless_file_lines
WHERE feed = 'risk'
GROUP BY ALL
