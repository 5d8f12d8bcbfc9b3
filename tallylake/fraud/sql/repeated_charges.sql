SELECT transaction_id, lag(transaction_id) OVER charges AS previous_transaction_id,
       account_id, merchant, amount,
       (epoch_us(event_ts) - lag(epoch_us(event_ts)) OVER charges) / 1e6 AS seconds_apart
FROM silver_transactions
WINDOW charges AS (PARTITION BY account_id, merchant, amount ORDER BY event_ts, transaction_id)
QUALIFY seconds_apart <= 60
