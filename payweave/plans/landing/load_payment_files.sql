SELECT
    line_id, file_id, payment_id, src_account_id, dest_account_id, payment_reference,
    number_value AS amount,
    time_value AS timestamp
FROM faultless_file_lines
WHERE feed = 'payments'
