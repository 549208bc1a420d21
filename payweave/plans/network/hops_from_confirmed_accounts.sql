WITH RECURSIVE reached (account_id, hops, origin_id) USING KEY (account_id) AS (
    SELECT account_id, 0, account_id
    FROM account_flags
    WHERE risk_flag = 2 AND account_id IS NOT NULL
    UNION ALL
    SELECT p.dest_account_id, min(r.hops) + 1, min(r.origin_id)
    FROM reached r
    JOIN payments p ON p.src_account_id = r.account_id
    ANTI JOIN recurring.reached seen ON seen.account_id = p.dest_account_id
    WHERE p.dest_account_id IS NOT NULL
    GROUP BY 1
)
SELECT * FROM reached
