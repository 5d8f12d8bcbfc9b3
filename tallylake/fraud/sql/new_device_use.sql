SELECT transaction_id, account_id, device_id, event_ts, amount,
       row_number() OVER (PARTITION BY account_id ORDER BY event_ts, transaction_id) - 1 AS known_devices,
       row_number() OVER (PARTITION BY device_id ORDER BY event_ts, transaction_id) - 1 AS prior_accounts
FROM (
    FROM silver_transactions
    WHERE device_id <> ''
    QUALIFY row_number() OVER (PARTITION BY account_id, device_id ORDER BY event_ts, transaction_id) = 1
)
QUALIFY known_devices > 0
