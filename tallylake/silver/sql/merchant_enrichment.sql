SELECT transaction_id, t.merchant, category, m.merchant IS NOT NULL AS is_listed,
       coalesce(m.merchant_category, 'unknown') AS merchant_category,
       coalesce(m.merchant_category <> category, false) AS category_differs
FROM silver_transactions t
LEFT JOIN merchants m ON m.merchant = t.merchant
