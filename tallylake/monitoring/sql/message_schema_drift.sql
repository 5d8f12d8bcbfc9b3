WITH objects AS (SELECT body, "timestamp" FROM {{message_objects}} WHERE body IS NOT NULL),
fields AS (
    SELECT "timestamp", unnest(json_keys(body)) AS field_name, unnest(json_type(body, '$.*')) AS kind
    FROM objects
), typed AS (
    SELECT *, CASE WHEN kind = 'VARCHAR' THEN 'string'
                   WHEN kind IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN 'number' ELSE lower(kind) END AS json_type,
           CASE WHEN field_name = 'amount' THEN 'number' WHEN field_name = 'location' THEN 'object'
                WHEN field_name = 'is_fraud' THEN 'boolean'
                WHEN field_name IN ('transaction_id', 'account_id', 'transaction_type', 'merchant',
                                    'category', 'timestamp', 'device_id') THEN 'string' END AS declared
    FROM fields
)
SELECT field_name, json_type, count(*) AS message_count,
       100 * count(*) / (SELECT count(*) FROM objects) AS share_pct,
       min("timestamp") AS first_seen, max("timestamp") AS last_seen,
       CASE WHEN declared IS NULL THEN 'unknown_field'
            WHEN json_type IN ('null', declared) THEN 'expected' ELSE 'wrong_type' END AS verdict
FROM typed
GROUP BY field_name, json_type, declared
