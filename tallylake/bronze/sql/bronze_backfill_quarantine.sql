SELECT "partition", "offset",
       CASE WHEN coalesce(octet_length(value), 0) = 0 THEN 'empty'
            WHEN body IS NULL THEN 'malformed'
            WHEN json_type(body, '$.amount') NOT IN ('NULL', 'DOUBLE', 'BIGINT', 'UBIGINT')
              OR json_type(body, '$.is_fraud') NOT IN ('NULL', 'BOOLEAN')
              OR json_type(body, '$.location') NOT IN ('NULL', 'OBJECT')
              OR list_has_any(json_type(body, '$.location.*'), ['VARCHAR', 'BOOLEAN', 'OBJECT', 'ARRAY'])
              THEN 'type_mismatch'
            ELSE 'ok' END AS status,
       coalesce(octet_length(value), 0) AS value_bytes, transaction_id,
       key = encode(account_id) AS key_matches
FROM {{message_records}}
