SELECT * EXCLUDE (arrival_seq) FROM unified
