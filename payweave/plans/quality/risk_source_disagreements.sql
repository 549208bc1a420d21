SELECT
    account_id,
    max(flag) FILTER (feed = 'risk_feed') AS main_flag,
    max(flag) FILTER (feed = 'risk_batches') AS batch_flag
FROM risk_rows
WHERE account_id IS NOT NULL
GROUP BY account_id
HAVING coalesce(main_flag, 0) <> coalesce(batch_flag, 0)
