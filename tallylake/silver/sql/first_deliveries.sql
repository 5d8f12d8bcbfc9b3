-- The first valid delivery of each transaction.
FROM {{valid_deliveries}}
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY kafka_timestamp, amount) = 1
