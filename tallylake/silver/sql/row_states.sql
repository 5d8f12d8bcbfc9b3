-- Every state of every Silver row: as stored, with no version, and after each distinct change.
SELECT *, 'upsert' AS op FROM silver_transactions
UNION ALL BY NAME
SELECT DISTINCT * FROM silver_changes
