SELECT transaction_id, account_id, kafka_timestamp, money AS amount, event_ts, reject_reason
FROM {{checked_deliveries}}
