SELECT transaction_id, "timestamp", event_ts, epoch_us(event_ts) AS epoch_micros,
       event_ts::DATE AS event_date, hour(event_ts)::INT AS hour_of_day,
       (dayofweek(event_ts) + 1)::INT AS day_of_week
FROM {{checked_deliveries}}
