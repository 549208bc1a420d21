SELECT line_id, file_id, feed, reason, line_text FROM landed_lines WHERE reason IS NOT NULL
