SELECT
    risk_flag,
    count(*) AS account_count,
    CAST(row_number() OVER (ORDER BY count(*) DESC, risk_flag) AS INT) AS position
FROM account_flags
GROUP BY risk_flag
