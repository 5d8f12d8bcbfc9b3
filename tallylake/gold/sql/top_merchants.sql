WITH totals AS (
    SELECT merchant, count(*) AS tx_count, sum(amount)::DECIMAL(28, 2) AS total_amount,
           count(DISTINCT account_id) AS account_count
    FROM silver_transactions
    GROUP BY ALL
)
FROM (
    SELECT 'count' AS measure, (row_number() OVER (ORDER BY tx_count DESC, merchant))::INT AS merchant_rank, *
    FROM totals
    UNION ALL
    SELECT 'amount', (row_number() OVER (ORDER BY total_amount DESC, merchant))::INT, * FROM totals
)
WHERE merchant_rank <= 10
