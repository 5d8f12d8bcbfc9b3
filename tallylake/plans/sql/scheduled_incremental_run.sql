WITH deliveries AS (
    SELECT *,
           CASE WHEN ingestion_timestamp < TIMESTAMPTZ '2024-12-28 00:00:00+00' THEN 1
                WHEN ingestion_timestamp < TIMESTAMPTZ '2025-01-02 00:00:00+00' THEN 2
                ELSE 4 END AS run_number,
           reject_reason IS NULL
           AND transaction_id NOT IN (SELECT transaction_id FROM silver_transactions)
           AND row_number() OVER (PARTITION BY transaction_id, reject_reason
                                  ORDER BY run_number, kafka_timestamp, money) = 1 AS inserted
    FROM {{checked_deliveries}}
), runs AS (
    SELECT run_number, CASE WHEN count(source) = 0 THEN 'skipped' ELSE 'processed' END AS status,
           count(source) AS new_rows, count(reject_reason) AS rejected_rows,
           count(*) FILTER (inserted) AS inserted_rows,
           count(DISTINCT event_ts::DATE) FILTER (inserted) AS dates_touched,
           coalesce(sum(money) FILTER (inserted), 0) AS added
    FROM unnest([1, 2, 3, 4]) numbers(run_number)
    LEFT JOIN deliveries USING (run_number)
    GROUP BY run_number
)
SELECT * EXCLUDE (added),
       ((SELECT count(*) FROM silver_transactions) + sum(inserted_rows) OVER so_far)::BIGINT AS gold_tx_count,
       ((SELECT coalesce(sum(amount), 0) FROM silver_transactions)
        + sum(added) OVER so_far)::DECIMAL(28, 2) AS gold_total_amount
FROM runs
WINDOW so_far AS (ORDER BY run_number)
