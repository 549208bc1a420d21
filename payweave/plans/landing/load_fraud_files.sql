SELECT file_id, payment_id, fraud_type, time_value AS fraud_reported_date, true AS fraud_flag
FROM faultless_file_lines
WHERE feed = 'fraud'
QUALIFY row_number() OVER (
    PARTITION BY file_id, payment_id
    ORDER BY time_value DESC NULLS LAST, fraud_type DESC NULLS LAST
) = 1
