SELECT min(timestamp) AS first_timestamp, max(timestamp) AS last_timestamp FROM payments
