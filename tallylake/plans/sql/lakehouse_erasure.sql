WITH stored(table_name, row_date, account_id, transaction_id) AS (
    SELECT 'bronze_transactions', ingestion_timestamp::DATE, account_id, transaction_id FROM bronze_transactions
    UNION ALL SELECT 'silver_transactions', event_ts::DATE, account_id, transaction_id FROM silver_transactions
    UNION ALL SELECT 'silver_changes', committed_at::DATE, account_id, transaction_id FROM silver_changes
    UNION ALL SELECT 'profile_history', valid_from::DATE, account_id, NULL FROM profile_history
    UNION ALL SELECT 'profile_snapshots', snapshot_ts::DATE, account_id, NULL FROM profile_snapshots
), erased_ids AS (
    SELECT transaction_id FROM delete_requests
    UNION SELECT transaction_id FROM stored SEMI JOIN delete_requests USING (account_id)
)
SELECT table_name, row_date, count(*) FILTER (goes) AS rows_removed, count(*) FILTER (NOT goes) AS rows_left,
       count(DISTINCT account_id) FILTER (NOT goes) AS accounts_left
FROM (
    SELECT *, coalesce(account_id IN (SELECT account_id FROM delete_requests)
                       OR transaction_id IN (FROM erased_ids), false) AS goes
    FROM stored
)
GROUP BY table_name, row_date
