WITH named AS (
    SELECT
        *,
        CASE
            WHEN file_name GLOB 'risk_feed_batch_*.csv' THEN 'batches'
            WHEN file_name = 'external_risk_feed.csv' THEN 'main'
        END AS source
    FROM landing_files
),
chosen AS (SELECT * FROM named QUALIFY source = min(source) OVER (PARTITION BY folder)),
loaded AS (
    SELECT
        folder,
        source,
        cells[list_position(names, 'account_id')] AS account_id,
        cells[list_position(names, 'risk_flag')] AS flag_text
    FROM chosen JOIN landed_cells USING (file_id)
    WHERE list_has_all(names, ['account_id', 'risk_flag'])
    QUALIFY bool_and(len(cells) IS NOT DISTINCT FROM len(names)) OVER (PARTITION BY file_id)
)
SELECT
    folder,
    account_id,
    max(CASE
        WHEN regexp_matches(flag_text, '[^-+0-9.eE ]') THEN 0
        WHEN TRY_CAST(flag_text AS DOUBLE) = 1 THEN 1
        WHEN TRY_CAST(flag_text AS DOUBLE) = 2 THEN 2
        ELSE 0
    END) AS risk_flag,
    source
FROM loaded
GROUP BY ALL
