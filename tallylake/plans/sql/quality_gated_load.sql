WITH loaded AS (
    SELECT *, date_trunc('hour', ingestion_timestamp) AS load_hour,
           20 * count(reject_reason) OVER load > count(*) OVER load AS held
    FROM {{checked_deliveries}}
    WINDOW load AS (PARTITION BY date_trunc('hour', ingestion_timestamp))
), decided AS (
    SELECT *, reject_reason IS NULL AND NOT held AS passes,
           passes AND transaction_id NOT IN (SELECT transaction_id FROM silver_transactions)
           AND row_number() OVER (PARTITION BY transaction_id, passes
                                  ORDER BY load_hour, kafka_timestamp, money) = 1 AS inserted
    FROM loaded
)
SELECT load_hour, CASE WHEN held THEN 'held' ELSE 'published' END AS status, count(*) AS input_rows,
       count(*) FILTER (reject_reason IN ('unparseable', 'missing_required')) AS missing_rows,
       count(*) FILTER (reject_reason = 'bad_timestamp') AS bad_timestamp_rows,
       count(*) FILTER (reject_reason = 'bad_amount') AS bad_amount_rows,
       count(*) FILTER (inserted) AS inserted_rows,
       coalesce(sum(money) FILTER (inserted), 0)::DECIMAL(28, 2) AS inserted_amount,
       count(*) FILTER (passes AND NOT inserted) AS repeated_rows
FROM decided
GROUP BY load_hour, held
