WITH latest AS (
    FROM {{valid_deliveries}}
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY kafka_timestamp DESC, amount) = 1
)
SELECT *, 'kept' AS action FROM silver_transactions ANTI JOIN latest USING (transaction_id)
UNION ALL
SELECT *, 'updated' FROM latest SEMI JOIN silver_transactions USING (transaction_id)
UNION ALL
SELECT *, 'inserted' FROM latest ANTI JOIN silver_transactions USING (transaction_id)
