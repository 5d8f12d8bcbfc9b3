WITH sides AS (
    SELECT 'gold' AS side, account_id, event_ts, amount FROM silver_transactions
    UNION ALL
    SELECT 'silver', account_id, event_ts, amount FROM {{stream_apply_changes}}
)
SELECT gold_table, group_key,
       nullif(count(*) FILTER (side = 'gold'), 0) AS gold_count,
       (sum(amount) FILTER (side = 'gold'))::DECIMAL(28, 2) AS gold_amount,
       nullif(count(*) FILTER (side = 'silver'), 0) AS silver_count,
       (sum(amount) FILTER (side = 'silver'))::DECIMAL(28, 2) AS silver_amount,
       CASE WHEN gold_count IS NULL THEN 'missing_in_gold'
            WHEN silver_count IS NULL THEN 'missing_in_silver'
            WHEN gold_count = silver_count AND gold_amount = silver_amount THEN 'match'
            ELSE 'mismatch' END AS status
FROM (SELECT side, amount, unnest(['daily_summary', 'account_profile']) AS gold_table,
             unnest([event_ts::DATE::VARCHAR, account_id]) AS group_key FROM sides)
WHERE group_key IS NOT NULL
GROUP BY gold_table, group_key
