SELECT transaction_id, count(*) AS delivery_count,
       count(DISTINCT (account_id, amount, merchant, category, is_fraud)) AS version_count,
       version_count > 1 AS has_conflict,
       min(kafka_timestamp) AS first_delivery, max(kafka_timestamp) AS last_delivery,
       bool_or(stored) AS in_silver
FROM (SELECT *, transaction_id IN (SELECT transaction_id FROM silver_transactions) AS stored
      FROM bronze_transactions WHERE transaction_id IS NOT NULL)
GROUP BY transaction_id
HAVING delivery_count > 1 OR in_silver
