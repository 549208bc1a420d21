-- Views that the job queries share (DuckDB).
WITH
risk_rows AS (
    SELECT
        feed, account_id, received_at,
        risk_flag AS flag_text,
        coalesce(
            regexp_full_match(risk_flag, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
            AND TRY_CAST(risk_flag AS DOUBLE) IN (0, 1, 2),
            false
        ) AS is_valid,
        CASE WHEN is_valid THEN TRY_CAST(TRY_CAST(risk_flag AS DOUBLE) AS INT) ELSE 0 END AS flag
    FROM (
        SELECT 'risk_feed' AS feed, * FROM risk_feed
        UNION ALL BY NAME
        SELECT 'risk_batches' AS feed, * FROM risk_batches
    )
),
batch_flags AS (SELECT * FROM risk_rows WHERE feed = 'risk_batches'),
account_flags AS (
    SELECT account_id, max(flag) AS risk_flag FROM risk_rows WHERE feed = 'risk_feed' GROUP BY 1
),
account_dates AS (
    SELECT account_id, opening_date
    FROM accounts
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY line_no DESC) = 1
),
snapshot_dates AS (
    SELECT snapshot_at, account_id, opening_date
    FROM account_snapshots
    QUALIFY row_number() OVER (PARTITION BY snapshot_at, account_id ORDER BY line_no DESC) = 1
),
-- Of any set of reports on one payment, the one with the lowest preference is its label.
ranked_reports AS (
    SELECT
        *,
        row_number() OVER (
            PARTITION BY payment_id
            ORDER BY fraud_reported_date DESC NULLS LAST, fraud_type DESC NULLS LAST
        ) AS preference
    FROM fraud_reports
),
latest_reports AS (
    SELECT payment_id, fraud_type, fraud_reported_date FROM ranked_reports WHERE preference = 1
),
due_reports AS (
    SELECT payment_id, fraud_type, fraud_reported_date
    FROM ranked_reports
    WHERE fraud_reported_date <= TIMESTAMP '2025-07-01'
    QUALIFY preference = min(preference) OVER (PARTITION BY payment_id)
),
finite_payments AS (
    SELECT *, CASE WHEN isfinite(amount) THEN amount END AS finite_amount FROM payments
),
unified AS (
    SELECT
        p.* EXCLUDE (chunk_id, received_at),
        sa.opening_date AS src_opening_date,
        da.opening_date AS dest_opening_date,
        coalesce(sr.risk_flag, 0) AS src_risk_flag,
        coalesce(dr.risk_flag, 0) AS dest_risk_flag,
        l.payment_id IS NOT NULL AS fraud_flag,
        l.fraud_type,
        l.fraud_reported_date
    FROM payments p
    LEFT JOIN account_dates sa ON sa.account_id = p.src_account_id
    LEFT JOIN account_dates da ON da.account_id = p.dest_account_id
    LEFT JOIN account_flags sr ON sr.account_id = p.src_account_id
    LEFT JOIN account_flags dr ON dr.account_id = p.dest_account_id
    LEFT JOIN latest_reports l ON l.payment_id = p.payment_id
),
-- The CSV export writes null, empty text and NaN alike, as an empty field.
exported_unified AS (
    SELECT
        * EXCLUDE (arrival_seq) REPLACE (
            nullif(payment_id, '') AS payment_id,
            nullif(src_account_id, '') AS src_account_id,
            nullif(dest_account_id, '') AS dest_account_id,
            nullif(payment_reference, '') AS payment_reference,
            CASE WHEN NOT isnan(amount) THEN amount END AS amount,
            nullif(fraud_type, '') AS fraud_type
        )
    FROM unified
),
-- Headers (with a null line_id) and non-blank lines as lists of fields; null if badly quoted.
landed_records AS (
    SELECT
        *,
        CASE WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)+') THEN
            list_transform(
                regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
                lambda f: CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END
            )
        END AS fields
    FROM (
        SELECT file_id, NULL AS line_id, header AS line_text FROM landing_files
        UNION ALL
        SELECT file_id, line_id, line_text FROM landing_lines
    )
    WHERE line_text <> ''
),
landed_files AS (
    SELECT
        f.*,
        coalesce(h.fields, []) AS names,
        CASE f.feed
            WHEN 'payments' THEN [
                'payment_id', 'src_account_id', 'dest_account_id',
                'payment_reference', 'amount', 'timestamp'
            ]
            WHEN 'accounts' THEN ['account_id', 'opening_date']
            WHEN 'risk' THEN ['account_id', 'risk_flag']
            WHEN 'fraud' THEN ['payment_id', 'fraud_type', 'fraud_reported_date']
        END AS required
    FROM landing_files f
    LEFT JOIN landed_records h ON h.file_id = f.file_id AND h.line_id IS NULL
),
landed_cells AS (
    SELECT
        l.line_id, l.file_id, l.line_text, f.feed, f.names, f.required,
        list_transform(
            l.fields,
            lambda v: CASE WHEN v NOT IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN') THEN v END
        ) AS cells
    FROM landed_records l
    LEFT JOIN landed_files f USING (file_id)
    WHERE l.line_id IS NOT NULL
),
-- A feed has at most one time column and one number column.
landed_values AS (
    SELECT
        *,
        cells[list_position(names, CASE feed
            WHEN 'payments' THEN 'timestamp'
            WHEN 'accounts' THEN 'opening_date'
            WHEN 'fraud' THEN 'fraud_reported_date'
        END)] AS time_text,
        cells[list_position(names, CASE feed
            WHEN 'payments' THEN 'amount'
            WHEN 'risk' THEN 'risk_flag'
        END)] AS number_text,
        CASE WHEN time_text NOT LIKE '0000%' AND regexp_full_match(
            time_text, '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?)?'
        ) THEN TRY_CAST(time_text AS TIMESTAMP) END AS time_value,
        CASE WHEN regexp_full_match(
            number_text, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *'
        ) THEN TRY_CAST(number_text AS DOUBLE) END AS number_value
    FROM landed_cells
),
landed_lines AS (
    SELECT
        line_id, file_id, feed, line_text,
        CASE
            WHEN required IS NULL THEN 'unknown_feed'
            WHEN NOT list_has_all(names, required) THEN 'missing_column'
            WHEN cells IS NULL THEN 'bad_quoting'
            WHEN len(cells) <> len(names) THEN 'field_count'
            WHEN time_text IS NOT NULL AND time_value IS NULL THEN 'bad_time'
            WHEN feed = 'payments' AND number_text IS NOT NULL AND number_value IS NULL
                THEN 'bad_amount'
        END AS reason,
        cells[list_position(names, 'payment_id')] AS payment_id,
        cells[list_position(names, 'src_account_id')] AS src_account_id,
        cells[list_position(names, 'dest_account_id')] AS dest_account_id,
        cells[list_position(names, 'payment_reference')] AS payment_reference,
        cells[list_position(names, 'account_id')] AS account_id,
        cells[list_position(names, 'fraud_type')] AS fraud_type,
        time_value,
        number_value,
        CASE number_value WHEN 1 THEN 1 WHEN 2 THEN 2 ELSE 0 END AS flag
    FROM landed_values
),
faultless_file_lines AS (
    SELECT * FROM landed_lines QUALIFY count(reason) OVER (PARTITION BY file_id) = 0
)
