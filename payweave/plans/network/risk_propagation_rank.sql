WITH RECURSIVE moves AS (
    SELECT
        src_account_id AS payer,
        dest_account_id AS payee,
        1 / count(*) OVER (PARTITION BY src_account_id) AS share
    FROM payments
    WHERE src_account_id <> dest_account_id
),
flagged AS (
    SELECT account_id, coalesce(risk_flag, 0) AS risk_flag
    FROM (SELECT DISTINCT unnest([payer, payee]) AS account_id FROM moves)
    LEFT JOIN account_flags USING (account_id)
),
weights AS (
    SELECT
        *,
        coalesce(risk_flag / nullif(sum(risk_flag) OVER (), 0), 1 / count(*) OVER ()) AS weight,
        account_id NOT IN (SELECT payer FROM moves) AS never_pays
    FROM flagged
),
scores AS (
    SELECT 0 AS step, *, weight AS score FROM weights
    UNION ALL
    SELECT
        step + 1, account_id, risk_flag, weight, never_pays,
        0.15 * weight + 0.85 * (
            coalesce(passed, 0) + weight * coalesce(sum(score) FILTER (never_pays) OVER (), 0)
        )
    FROM scores
    LEFT JOIN (
        SELECT payee, sum(score * share) AS passed
        FROM scores JOIN moves ON payer = account_id
        GROUP BY 1
    ) ON payee = account_id
    WHERE step < 20
)
SELECT account_id, risk_flag, score FROM scores WHERE step = 20
