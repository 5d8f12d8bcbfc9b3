SELECT count(*) AS message_count, count(transaction_id) AS tx_count,
       message_count - tx_count AS skipped_count, count(transaction_id) FILTER (labelled) AS fraud_count,
       ((2000 * fraud_count + tx_count) // nullif(2 * tx_count, 0) * 0.1)::DECIMAL(4, 1) AS fraud_pct
FROM {{message_records}}
