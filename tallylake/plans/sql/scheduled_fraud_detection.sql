-- Silver as it stands after each run is flagged apart, by giving every run its own account names.
WITH arrivals AS (
    SELECT transaction_id, account_id, amount, merchant, event_ts, lat, lon, 0 AS inserted_by
    FROM silver_transactions
    UNION ALL
    SELECT transaction_id, account_id, money, merchant, event_ts, location['lat'], location['lon'],
           CASE WHEN ingestion_timestamp < TIMESTAMPTZ '2024-12-28 00:00:00+00' THEN 1
                WHEN ingestion_timestamp < TIMESTAMPTZ '2025-01-02 00:00:00+00' THEN 2
                ELSE 3 END AS seen_by
    FROM {{checked_deliveries}}
    WHERE reject_reason IS NULL AND transaction_id NOT IN (SELECT transaction_id FROM silver_transactions)
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY seen_by, kafka_timestamp, money) = 1
), transactions AS (
    SELECT * REPLACE (run_number || account_id AS account_id), account_id AS account
    FROM arrivals
    JOIN unnest([0, 1, 2, 3]) numbers(run_number) ON inserted_by <= run_number
)
SELECT run_number, transaction_id,
       CASE WHEN inserted_by = run_number THEN 'inserted' ELSE 'revised' END AS action,
       account AS account_id, event_ts, amount, coalesce(merchant_category, 'unknown') AS merchant_category,
       seconds_since_last, is_suspicious
FROM {{flagged}}
LEFT JOIN merchants USING (merchant)
QUALIFY run_number > 0
    AND is_suspicious IS DISTINCT FROM lag(is_suspicious) OVER (PARTITION BY transaction_id ORDER BY run_number)
