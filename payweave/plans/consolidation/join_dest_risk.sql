SELECT p.* EXCLUDE (chunk_id, received_at), coalesce(r.risk_flag, 0) AS dest_risk_flag
FROM payments p
LEFT JOIN account_flags r ON r.account_id = p.dest_account_id
