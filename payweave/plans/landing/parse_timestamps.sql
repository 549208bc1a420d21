SELECT
    line_id,
    feed,
    CASE WHEN len(cells) = len(names) THEN time_text END AS time_text,
    CASE WHEN len(cells) = len(names) THEN time_value END AS parsed
FROM landed_values
