SELECT
    count(src_opening_date) AS src_matched,
    count(*) - src_matched AS src_missing,
    100 * src_matched / nullif(count(*), 0) AS src_matched_pct,
    count(dest_opening_date) AS dest_matched,
    count(*) - dest_matched AS dest_missing,
    100 * dest_matched / nullif(count(*), 0) AS dest_matched_pct
FROM unified
