SELECT account_id, date_trunc('hour', event_ts) - to_hours(back) AS window_start,
       count(*) AS tx_count, sum(amount)::DECIMAL(28, 2) AS total_amount
FROM (SELECT account_id, event_ts, amount, unnest(range(24)) AS back FROM silver_transactions)
GROUP BY ALL
HAVING tx_count >= 10
