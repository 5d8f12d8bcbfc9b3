SELECT run_number, "partition", count(*) AS row_count, count(DISTINCT "offset") AS distinct_offsets,
       min("offset") AS min_offset, max("offset") AS max_offset,
       count(transaction_id) AS with_id_count
FROM {{message_records}}
JOIN (VALUES (1), (2), (3)) runs(run_number)
  ON run_number > 1 OR kafka_timestamp < TIMESTAMPTZ '2025-01-09 00:00:00+00'
GROUP BY ALL
