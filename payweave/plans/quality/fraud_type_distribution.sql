SELECT fraud_type, count(*) AS case_count
FROM latest_reports
WHERE fraud_type IS NOT NULL
GROUP BY 1
