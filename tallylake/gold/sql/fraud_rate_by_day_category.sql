SELECT event_ts::DATE AS event_date, category, count(*) AS tx_count,
       sum(amount)::DECIMAL(28, 2) AS total_amount,
       count(*) FILTER (is_suspicious) AS suspicious_count,
       coalesce(sum(amount) FILTER (is_suspicious), 0)::DECIMAL(28, 2) AS suspicious_amount,
       100 * suspicious_count / tx_count AS suspicious_pct,
       count(*) FILTER (is_fraud) AS labelled_count,
       coalesce(sum(amount) FILTER (is_fraud), 0)::DECIMAL(28, 2) AS labelled_amount,
       100 * labelled_count / tx_count AS labelled_pct
FROM {{flagged_silver}}
GROUP BY event_date, category
