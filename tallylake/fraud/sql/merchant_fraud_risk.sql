SELECT *, 100 * fraud_count / tx_count AS fraud_pct,
       100 * sum(fraud_count) OVER peers / sum(tx_count) OVER peers AS category_fraud_pct,
       fraud_pct / nullif(category_fraud_pct, 0) AS lift
FROM (
    SELECT merchant, coalesce(merchant_category, 'unknown') AS merchant_category,
           count(*) AS tx_count, count(*) FILTER (is_fraud) AS fraud_count,
           coalesce(sum(amount) FILTER (is_fraud), 0)::DECIMAL(28, 2) AS fraud_amount,
           count(DISTINCT account_id) FILTER (is_fraud) AS victim_count
    FROM silver_transactions
    LEFT JOIN merchants USING (merchant)
    GROUP BY ALL
)
WINDOW peers AS (PARTITION BY merchant_category)
