WITH amounts AS (
    SELECT
        *,
        CAST(amount AS VARCHAR) AS amount_text,
        CASE WHEN amount < 0 THEN '-' ELSE '' END AS sign,
        regexp_replace(amount_text, '[-.]|e.*', '', 'g') AS digits,
        TRY_CAST(split_part(amount_text, 'e', 2) AS INT) AS exponent
    FROM unified
),
cells AS (
    SELECT
        arrival_seq,
        list_transform(
            [src_opening_date, dest_opening_date, fraud_reported_date],
            lambda t: regexp_replace(
                strftime(t, '%Y-%m-%d %H:%M:%S.%f'), '( 00:00:00)?\.000000$', ''
            )
        ) AS dates,
        [
            payment_id, src_account_id, dest_account_id, payment_reference,
            CASE
                WHEN isnan(amount) THEN NULL
                WHEN exponent < 0 THEN sign || '0.' || repeat('0', -exponent - 1) || digits
                WHEN exponent > 0 THEN sign || rpad(digits, exponent + 1, '0') || '.0'
                ELSE amount_text
            END,
            replace(strftime(timestamp, '%Y-%m-%d %H:%M:%S.%f'), '.000000', ''),
            dates[1], dates[2],
            CAST(src_risk_flag AS VARCHAR), CAST(dest_risk_flag AS VARCHAR),
            CASE WHEN fraud_flag THEN 'True' ELSE 'False' END,
            fraud_type, dates[3]
        ] AS texts
    FROM amounts
)
SELECT
    row_number() OVER (ORDER BY arrival_seq) AS position,
    array_to_string(
        list_transform(texts, lambda v: CASE
            WHEN regexp_matches(v, '[,"\r\n]') THEN '"' || replace(v, '"', '""') || '"'
            ELSE coalesce(v, '')
        END),
        ','
    ) AS line
FROM cells
