WITH bronze_transactions AS {{ingested_messages}}, silver_transactions AS (
    SELECT transaction_id, account_id, "partition", "offset", event_ts, kafka_timestamp, money AS amount,
           location['lat'] AS lat, location['lon'] AS lon
    FROM {{checked_deliveries}}
    WHERE reject_reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY transaction_id
                               ORDER BY kafka_timestamp, money, "partition", "offset") = 1
)
SELECT firsts.* EXCLUDE (lat, lon), is_amount_outlier, is_distant_location
FROM silver_transactions firsts
JOIN {{stream_rule_alerts}} alerts USING (transaction_id)
