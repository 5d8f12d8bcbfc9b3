WITH bronze AS (
    SELECT transaction_id, account_id, transaction_type, amount, merchant, category, "timestamp",
           location, device_id, is_fraud
    FROM bronze_transactions
), counted AS (
    UNPIVOT (SELECT 'bronze' AS layer,
                    [count(*), count(COLUMNS(*)),
                     count(CASE WHEN trim(COLUMNS(*)::VARCHAR, ' ') = '' THEN 1 END)] AS "\0"
             FROM bronze) ON COLUMNS(* EXCLUDE layer)
    UNION ALL
    UNPIVOT (SELECT 'silver' AS layer,
                    [count(*), count(COLUMNS(*)),
                     count(CASE WHEN trim(COLUMNS(*)::VARCHAR, ' ') = '' THEN 1 END)] AS "\0"
             FROM silver_transactions) ON COLUMNS(* EXCLUDE layer)
)
SELECT layer, name AS column_name, value[1] AS row_count, value[2] AS filled_count,
       value[3] AS blank_count, 100 * filled_count / nullif(row_count, 0) AS filled_pct
FROM counted
