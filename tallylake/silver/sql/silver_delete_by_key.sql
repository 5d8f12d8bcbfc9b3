FROM silver_transactions t
WHERE NOT EXISTS (FROM delete_requests r WHERE r.account_id = t.account_id)
  AND NOT EXISTS (FROM delete_requests r WHERE r.transaction_id = t.transaction_id)
