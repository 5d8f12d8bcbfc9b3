-- Bronze with its typed event time and amount, and the reason to reject each row, if any.
SELECT *,
       CASE WHEN regexp_full_match("timestamp",
                '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?')
            THEN try_cast("timestamp" AS TIMESTAMPTZ) END AS event_ts,
       try_cast(amount::VARCHAR AS DECIMAL(18, 2)) AS money,
       CASE WHEN coalesce(transaction_id, account_id, transaction_type, merchant, category,
                          "timestamp", device_id) IS NULL
                 AND amount IS NULL AND location IS NULL AND is_fraud IS NULL THEN 'unparseable'
            WHEN (transaction_id || account_id || transaction_type || merchant || category
                  || "timestamp" || amount) IS NULL THEN 'missing_required'
            WHEN event_ts IS NULL THEN 'bad_timestamp'
            WHEN money IS NULL OR money <= 0 THEN 'bad_amount' END AS reject_reason
FROM bronze_transactions
