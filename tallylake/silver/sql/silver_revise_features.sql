WITH transactions AS {{stream_apply_changes}}
SELECT transaction_id, account_id, amount, merchant, event_ts, seconds_since_last, tx_count_24h,
       coalesce(merchant_category, 'unknown') AS merchant_category,
       avg(amount) OVER account AS account_avg_amount,
       median(amount::DOUBLE) OVER account AS account_median_amount,
       is_amount_outlier, is_distant_location, is_suspicious
FROM {{flagged}}
LEFT JOIN merchants USING (merchant)
WINDOW account AS (PARTITION BY account_id)
