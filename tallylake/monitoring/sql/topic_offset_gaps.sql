SELECT "partition", lag("offset") OVER log + 1 AS first_missing, "offset" - 1 AS last_missing,
       last_missing - first_missing + 1 AS missing_count,
       lag("timestamp") OVER log AS before_ts, "timestamp" AS after_ts
FROM topic_messages
WINDOW log AS (PARTITION BY "partition" ORDER BY "offset")
QUALIFY missing_count > 0
