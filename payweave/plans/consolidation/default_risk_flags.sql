SELECT
    p.arrival_seq,
    coalesce(s.risk_flag, 0) AS src_risk_flag,
    s.account_id IS NULL AS src_defaulted,
    coalesce(d.risk_flag, 0) AS dest_risk_flag,
    d.account_id IS NULL AS dest_defaulted
FROM payments p
LEFT JOIN account_flags s ON s.account_id = p.src_account_id
LEFT JOIN account_flags d ON d.account_id = p.dest_account_id
