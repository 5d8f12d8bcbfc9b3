SELECT row_number() OVER arrivals AS seq, "partition", "offset", transaction_id, labelled,
       count(*) FILTER (labelled) OVER arrivals AS running_fraud_count, seq % 100 = 0 AS is_progress_mark
FROM {{message_records}}
WHERE transaction_id IS NOT NULL
WINDOW arrivals AS (ORDER BY kafka_timestamp, "partition", "offset")
