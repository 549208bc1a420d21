SELECT p.* EXCLUDE (chunk_id, received_at), a.opening_date AS src_opening_date
FROM payments p
LEFT JOIN account_dates a ON a.account_id = p.src_account_id
