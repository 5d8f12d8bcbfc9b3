SELECT change_id, commit_version, transaction_id,
       CASE WHEN was IS NOT DISTINCT FROM now THEN 'none' WHEN was IS NULL THEN 'inserted'
            WHEN now IS NULL THEN 'deleted' ELSE 'updated' END AS effect,
       CASE WHEN effect = 'updated' THEN array_to_string(
           [name FOR name IN json_keys(to_json(now))
            IF (to_json(was) ->> name) IS DISTINCT FROM (to_json(now) ->> name)], ',')
       END AS changed_columns,
       was.amount AS old_amount, now.amount AS new_amount,
       was.is_fraud AS old_is_fraud, now.is_fraud AS new_is_fraud
FROM {{row_transitions}}
