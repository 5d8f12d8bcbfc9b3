WITH transactions AS {{first_deliveries}}
SELECT transaction_id, account_id, transaction_type, amount, merchant, category, event_ts,
       hour(event_ts)::INT AS hour_of_day, (dayofweek(event_ts) + 1)::INT AS day_of_week,
       seconds_since_last, tx_count_24h, coalesce(merchant_category, 'unknown') AS merchant_category,
       avg(amount) OVER account AS account_avg_amount,
       median(amount::DOUBLE) OVER account AS account_median_amount,
       is_amount_outlier, is_distant_location, is_suspicious
FROM {{flagged}}
LEFT JOIN merchants USING (merchant)
WINDOW account AS (PARTITION BY account_id)
