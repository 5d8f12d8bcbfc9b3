SELECT (dayofweek(event_ts) + 1)::INT AS day_of_week, hour(event_ts)::INT AS hour_of_day,
       category, transaction_type, count(*) AS tx_count, sum(amount)::DECIMAL(28, 2) AS total_amount,
       count(DISTINCT account_id) AS account_count, count(*) FILTER (is_fraud) AS labelled_count
FROM silver_transactions
GROUP BY CUBE (day_of_week, hour_of_day, category, transaction_type)
HAVING tx_count > 0
