SELECT * EXCLUDE (arrival_seq) FROM unified ORDER BY arrival_seq
