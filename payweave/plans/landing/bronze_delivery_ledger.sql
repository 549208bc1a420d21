WITH contents AS (
    SELECT
        f.file_id, f.folder, f.file_name, f.feed, f.header,
        count(l.line_id) AS line_count,
        count(l.line_id) FILTER (coalesce(l.line_text, '') = '') AS blank_count,
        list(l.line_text ORDER BY l.line_id) FILTER (l.line_text <> '') AS records
    FROM landing_files f
    LEFT JOIN landing_lines l USING (file_id)
    GROUP BY ALL
)
SELECT
    file_id, folder, file_name, feed, line_count, blank_count,
    CASE WHEN line_count > blank_count THEN
        nullif(min(file_id) OVER (PARTITION BY feed, header, records), file_id)
    END AS duplicate_of
FROM contents
