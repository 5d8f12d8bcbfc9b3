SELECT transaction_id, account_id, event_ts, count(*) OVER last_day AS tx_count_24h,
       (sum(amount) OVER last_day)::DECIMAL(28, 2) AS amount_24h
FROM silver_transactions
WINDOW last_day AS (PARTITION BY account_id ORDER BY epoch_us(event_ts) RANGE 86399999999 PRECEDING)
