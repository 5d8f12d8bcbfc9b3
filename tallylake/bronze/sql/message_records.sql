-- Each message with the fields of its record.
SELECT key, value, "partition", "offset", "timestamp" AS kafka_timestamp, body,
       body ->> '$.transaction_id' AS transaction_id,
       body ->> '$.account_id' AS account_id,
       body ->> '$.transaction_type' AS transaction_type,
       CASE WHEN json_type(body, '$.amount') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            THEN (body ->> '$.amount')::DOUBLE END AS amount,
       body ->> '$.merchant' AS merchant,
       body ->> '$.category' AS category,
       body ->> '$.timestamp' AS "timestamp",
       coalesce((body -> '$.is_fraud')::VARCHAR = 'true', false) AS labelled
FROM {{message_objects}}
