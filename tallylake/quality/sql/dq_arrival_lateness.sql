SELECT kafka_timestamp::DATE AS arrival_date, count(*) AS row_count, count(delay) AS timed_count,
       count(*) FILTER (delay < 0) AS early_count, count(*) FILTER (delay > 3600) AS over_1h_count,
       count(*) FILTER (delay > 86400) AS over_24h_count,
       list(delay ORDER BY delay)[(timed_count * 50 + 99) // 100] AS median_delay_s,
       list(delay ORDER BY delay)[(timed_count * 99 + 99) // 100] AS p99_delay_s,
       max(epoch_us(ingestion_timestamp) - epoch_us(kafka_timestamp)) / 1e6 AS max_ingest_lag_s
FROM (SELECT *, (epoch_us(kafka_timestamp) - epoch_us(event_ts)) / 1e6 AS delay FROM {{checked_deliveries}})
GROUP BY arrival_date
