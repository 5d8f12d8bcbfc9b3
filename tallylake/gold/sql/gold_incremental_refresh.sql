WITH transactions AS {{stream_apply_changes}}, listed AS (
    SELECT amount, is_suspicious,
           unnest(['daily_summary', 'hourly_volume', 'category_average', 'account_profile',
                   'top_merchants', 'fraud_cases']) AS table_name,
           unnest([strftime(event_ts, '%Y-%m-%d'), strftime(event_ts, '%Y-%m-%dT%H'), category, account_id,
                   merchant, CASE WHEN is_suspicious THEN transaction_id END]) AS row_key
    FROM {{flagged}}
)
SELECT table_name, row_key, count(*) AS tx_count, sum(amount)::DECIMAL(28, 2) AS total_amount,
       CASE WHEN table_name = 'daily_summary' THEN count(*) FILTER (is_suspicious) END AS suspicious_count,
       CASE WHEN table_name = 'account_profile' THEN median(amount::DOUBLE) END AS median_amount
FROM listed
WHERE row_key IS NOT NULL
GROUP BY table_name, row_key
QUALIFY table_name <> 'top_merchants'
     OR row_number() OVER (PARTITION BY table_name ORDER BY tx_count DESC, row_key) <= 10
