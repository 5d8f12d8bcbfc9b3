SELECT transaction_id, account_id, event_ts,
       lag(transaction_id) OVER timeline AS previous_transaction_id,
       (epoch_us(event_ts) - lag(epoch_us(event_ts)) OVER timeline) / 1e6 AS seconds_since_last
FROM silver_transactions
WINDOW timeline AS (PARTITION BY account_id ORDER BY event_ts, transaction_id)
