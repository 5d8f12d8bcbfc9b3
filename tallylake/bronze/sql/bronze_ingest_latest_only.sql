SELECT "partition", "offset", kafka_timestamp, transaction_id, account_id, amount
FROM {{message_records}}
QUALIFY coalesce("offset" > max("offset")
    FILTER (kafka_timestamp < TIMESTAMPTZ '2025-01-08 00:00:00+00') OVER (PARTITION BY "partition"), true)
