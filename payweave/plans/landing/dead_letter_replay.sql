WITH renamed AS (
    SELECT
        line_id, c.file_id, cells, required,
        list_transform(names, lambda n: regexp_replace(lower(n), '_v2$', '')) AS repaired
    FROM landed_cells c JOIN landed_lines l USING (line_id)
    WHERE c.feed = 'payments' AND l.reason IS NOT NULL
),
texts AS (
    SELECT
        line_id, file_id,
        list_transform(required, lambda n: cells[list_position(repaired, n)]) AS cell,
        regexp_replace(
            cell[6], '^(\d\d)/(\d\d)/(\d{4}) (\d\d:\d\d:\d\d)$', '\3-\2-\1 \4'
        ) AS time_text
    FROM renamed
    WHERE list_has_all(repaired, required) AND len(cells) = len(repaired)
)
SELECT
    line_id, file_id,
    cell[1] AS payment_id,
    cell[2] AS src_account_id,
    cell[3] AS dest_account_id,
    cell[4] AS payment_reference,
    TRY_CAST(cell[5] AS DOUBLE) AS amount,
    TRY_CAST(time_text AS TIMESTAMP) AS timestamp
FROM texts
WHERE (
    cell[5] IS NULL
    OR regexp_full_match(cell[5], ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
) AND (
    time_text IS NULL
    OR year(timestamp) > 0 AND regexp_full_match(
        time_text, '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?)?'
    )
)
