SELECT transaction_id, kafka_timestamp, account_id, amount, merchant, "timestamp"
FROM bronze_transactions
WHERE transaction_id IS NOT NULL
QUALIFY coalesce(kafka_timestamp - INTERVAL 24 HOURS >= lag(kafka_timestamp)
    OVER (PARTITION BY transaction_id ORDER BY kafka_timestamp, amount NULLS LAST), true)
