WITH timed AS (SELECT date_trunc('hour', event_ts) AS hour_start, amount FROM silver_transactions)
SELECT hour_start, count(amount) AS tx_count, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS total_amount
FROM (SELECT unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start
      FROM timed)
LEFT JOIN timed USING (hour_start)
GROUP BY ALL
