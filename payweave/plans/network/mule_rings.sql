WITH RECURSIVE links AS (
    SELECT DISTINCT
        unnest([src_account_id, dest_account_id]) AS account_id,
        unnest([dest_account_id, src_account_id]) AS other_id
    FROM payments
    WHERE src_account_id <> dest_account_id
        AND payment_id IN (SELECT payment_id FROM fraud_reports WHERE fraud_type = 'mule_transfer')
),
reachable AS (
    SELECT account_id, account_id AS start_id FROM links
    UNION
    SELECT other_id, start_id FROM reachable JOIN links USING (account_id) WHERE start_id < other_id
),
rings AS (SELECT account_id, min(start_id) AS ring_id FROM reachable GROUP BY 1)
SELECT account_id, ring_id, count(*) OVER (PARTITION BY ring_id) AS ring_size, link_count
FROM rings
JOIN (SELECT account_id, count(*) AS link_count FROM links GROUP BY 1) USING (account_id)
