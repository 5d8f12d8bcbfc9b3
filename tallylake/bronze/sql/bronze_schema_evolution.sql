SELECT transaction_id, account_id, transaction_type, amount, merchant, category, "timestamp",
       location['lat'] AS lat, location['lon'] AS lon, device_id, is_fraud, channel, installments,
       kafka_timestamp, ingestion_timestamp
FROM (FROM bronze_transactions UNION ALL BY NAME FROM bronze_new_layout)
