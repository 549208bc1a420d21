SELECT file_id, account_id, time_value AS opening_date
FROM faultless_file_lines
WHERE feed = 'accounts'
QUALIFY row_number() OVER (PARTITION BY file_id, account_id ORDER BY line_id DESC) = 1
