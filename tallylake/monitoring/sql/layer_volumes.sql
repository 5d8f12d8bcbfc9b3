WITH times AS (
    SELECT 'topic' AS layer, "timestamp" AS ts FROM topic_messages
    UNION ALL SELECT 'bronze', ingestion_timestamp FROM bronze_transactions
    UNION ALL SELECT 'silver', kafka_timestamp FROM silver_transactions
    UNION ALL SELECT 'gold', valid_from FROM profile_history
)
SELECT layer, count(ts) AS row_count, count(ts) = 0 AS is_empty, min(ts) AS oldest_ts, max(ts) AS newest_ts,
       count(*) FILTER (ts > newest - INTERVAL 24 HOURS) AS rows_last_24h
FROM unnest(['topic', 'bronze', 'silver', 'gold']) layers(layer)
LEFT JOIN (SELECT *, max(ts) OVER (PARTITION BY layer) AS newest FROM times) USING (layer)
GROUP BY layer
