WITH transactions AS {{silver_merge_insert_new}}
SELECT transaction_id, account_id, amount, merchant, category, event_ts, kafka_timestamp,
       seconds_since_last, tx_count_24h, is_amount_outlier
FROM {{flagged}}
