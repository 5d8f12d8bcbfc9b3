-- The rules along each account's order of arrival, with the time limit still taken in event time.
WITH transactions AS (
    SELECT * REPLACE (kafka_timestamp AS event_ts), event_ts AS happened_at,
           abs(epoch_us(event_ts) - lag(epoch_us(event_ts))
               OVER (PARTITION BY account_id ORDER BY kafka_timestamp, transaction_id)) AS micros_apart
    FROM silver_transactions
)
FROM (
    SELECT transaction_id, account_id, happened_at AS event_ts, kafka_timestamp, amount, is_amount_outlier,
           coalesce(micros_apart < 1800000000 AND km_from_last > 500, false) AS is_distant_location
    FROM {{flagged}}
)
WHERE is_amount_outlier OR is_distant_location
