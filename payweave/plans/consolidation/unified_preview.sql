SELECT CAST(row_number() OVER (ORDER BY arrival_seq) AS INT) AS position, * EXCLUDE (arrival_seq)
FROM unified
ORDER BY arrival_seq
LIMIT 5
