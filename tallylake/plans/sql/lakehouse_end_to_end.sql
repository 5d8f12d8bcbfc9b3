WITH bronze_transactions AS {{ingested_messages}}, transactions AS {{first_deliveries}}
SELECT event_ts::DATE AS event_date, count(*) AS tx_count, sum(amount)::DECIMAL(28, 2) AS total_amount,
       count(DISTINCT account_id) AS account_count, count(*) FILTER (is_fraud) AS labelled_count,
       count(*) FILTER (is_suspicious) AS suspicious_count
FROM {{flagged}}
GROUP BY event_date
