WITH positions AS (
    SELECT group_id, "partition", arg_max(next_offset, commit_id) AS next_offset
    FROM consumer_offsets GROUP BY ALL
), readers AS (
    SELECT group_id, unnest((SELECT list(DISTINCT "partition") FROM topic_messages)) AS "partition"
    FROM (SELECT DISTINCT group_id FROM consumer_offsets)
)
SELECT group_id, "partition", next_offset, max("offset") + 1 AS end_offset,
       sum(("offset" >= next_offset)::INT)::BIGINT AS unread_messages,
       min("timestamp") FILTER ("offset" >= next_offset) AS oldest_unread_ts,
       greatest(min("offset"), next_offset) - next_offset AS expired_offsets
FROM readers
JOIN topic_messages USING ("partition")
LEFT JOIN positions USING (group_id, "partition")
GROUP BY group_id, "partition", next_offset
