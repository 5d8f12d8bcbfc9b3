SELECT account_id, count(*) AS tx_count, sum(amount)::DECIMAL(28, 2) AS total_amount,
       avg(amount) AS avg_amount, max(amount) AS max_amount, stddev_samp(amount) AS stddev_amount,
       min(event_ts) AS first_ts, max(event_ts) AS last_ts,
       last(merchant ORDER BY event_ts, transaction_id) AS last_merchant,
       last(device_id ORDER BY event_ts, transaction_id) AS last_device_id
FROM silver_transactions
GROUP BY account_id
