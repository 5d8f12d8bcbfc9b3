SELECT *, 100 * row_count / sum(row_count) OVER (PARTITION BY ingestion_date) AS share_pct
FROM (
    SELECT ingestion_timestamp::DATE AS ingestion_date, coalesce(reject_reason, 'valid') AS outcome,
           count(*) AS row_count
    FROM {{checked_deliveries}}
    GROUP BY ALL
)
