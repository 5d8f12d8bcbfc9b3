-- Each distinct change with the row as it `was` before and as it is `now`.
SELECT *, lag(now) OVER (PARTITION BY transaction_id
                         ORDER BY commit_version NULLS FIRST, change_id) AS was
FROM (
    SELECT transaction_id, commit_version, change_id, committed_at,
           CASE WHEN op = 'upsert' THEN struct_pack(account_id, amount, category, device_id, event_ts,
               is_fraud, kafka_timestamp, lat, lon, merchant, transaction_type) END AS now
    FROM {{row_states}}
)
QUALIFY change_id IS NOT NULL
