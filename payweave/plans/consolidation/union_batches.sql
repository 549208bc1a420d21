SELECT * FROM risk_feed UNION ALL BY NAME SELECT * FROM risk_batches
