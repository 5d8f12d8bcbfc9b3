SELECT event_ts::DATE AS event_date, count(*) AS tx_count, sum(amount)::DECIMAL(28, 2) AS total_amount,
       avg(amount) AS avg_amount, min(amount) AS min_amount, max(amount) AS max_amount,
       count(DISTINCT account_id) AS account_count, count(DISTINCT merchant) AS merchant_count,
       count(*) FILTER (is_fraud) AS labelled_count, count(*) FILTER (is_suspicious) AS suspicious_count,
       100 * labelled_count / tx_count AS labelled_pct, 100 * suspicious_count / tx_count AS suspicious_pct
FROM {{flagged_silver}}
GROUP BY event_date
