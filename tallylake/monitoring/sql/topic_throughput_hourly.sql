SELECT "partition", hour_start, count(*) AS message_count,
       coalesce(sum(octet_length(value)), 0)::BIGINT AS value_bytes, max(in_second) AS peak_per_second,
       count(DISTINCT key) AS key_count, max(with_key) AS top_key_messages,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY hour_start) AS hour_share_pct
FROM (
    SELECT *, date_trunc('hour', "timestamp") AS hour_start,
           count(*) OVER (PARTITION BY "partition", date_trunc('second', "timestamp")) AS in_second,
           count(key) OVER (PARTITION BY "partition", hour_start, key) AS with_key
    FROM topic_messages
)
GROUP BY "partition", hour_start
