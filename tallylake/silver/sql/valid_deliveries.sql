-- The Bronze rows that pass validation, in Silver's columns.
SELECT transaction_id, account_id, transaction_type, money AS amount, merchant, category, event_ts,
       location['lat'] AS lat, location['lon'] AS lon, device_id, is_fraud, kafka_timestamp
FROM {{checked_deliveries}}
WHERE reject_reason IS NULL
