SELECT account_id, count(*) AS tx_count, sum(amount)::DECIMAL(28, 2) AS total_amount,
       avg(amount) AS avg_amount, median(amount::DOUBLE) AS median_amount,
       stddev_samp(amount) AS stddev_amount, min(event_ts) AS first_ts, max(event_ts) AS last_ts,
       count(DISTINCT merchant) AS merchant_count, count(DISTINCT nullif(device_id, '')) AS device_count,
       first(category ORDER BY uses DESC, category) AS top_category
FROM (SELECT *, count(*) OVER (PARTITION BY account_id, category) AS uses FROM silver_transactions)
GROUP BY account_id
