SELECT transaction_id, account_id, transaction_type, amount, merchant, category, "timestamp",
       location['lat'] AS lat, location['lon'] AS lon, device_id, is_fraud, kafka_timestamp,
       count(*) OVER (PARTITION BY transaction_id) AS delivery_count
FROM bronze_transactions
WHERE transaction_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY transaction_id
                           ORDER BY kafka_timestamp, ingestion_timestamp, amount NULLS LAST) = 1
