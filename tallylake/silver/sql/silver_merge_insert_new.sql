SELECT *, 'kept' AS action FROM silver_transactions
UNION ALL
SELECT *, 'inserted' FROM {{first_deliveries}} ANTI JOIN silver_transactions USING (transaction_id)
