SELECT *, CASE WHEN sum(added_count) OVER (PARTITION BY event_date) > 0 THEN 2 ELSE 1 END AS written_by_run
FROM (
    SELECT event_ts::DATE AS event_date, category, count(*) AS tx_count,
           sum(amount)::DECIMAL(28, 2) AS total_amount, count(DISTINCT account_id) AS account_count,
           count(*) FILTER (kafka_timestamp >= TIMESTAMPTZ '2024-12-21 00:00:00+00') AS added_count
    FROM silver_transactions
    GROUP BY ALL
)
