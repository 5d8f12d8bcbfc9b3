SELECT period, category, count(*) AS tx_count, sum(amount)::DECIMAL(28, 2) AS total_amount,
       avg(amount) AS avg_amount,
       100 * sum(amount) / sum(sum(amount)) OVER (PARTITION BY period) AS amount_share_pct
FROM (SELECT category, amount,
             unnest([strftime(event_ts, '%Y-%m-%d'), strftime(event_ts, '%Y-%m'), 'all']) AS period
      FROM silver_transactions)
GROUP BY period, category
