WITH groups AS (
    SELECT 'daily_summary' AS table_name, count(*) AS n, sum(amount) AS total
    FROM silver_transactions GROUP BY event_ts::DATE
    UNION ALL SELECT 'hourly_volume', count(*), sum(amount)
    FROM silver_transactions GROUP BY date_trunc('hour', event_ts)
    UNION ALL SELECT 'category_average', count(*), sum(amount) FROM silver_transactions GROUP BY category
    UNION ALL SELECT 'account_profile', count(*), sum(amount) FROM silver_transactions GROUP BY account_id
    UNION ALL (SELECT 'top_merchants', count(*), sum(amount) FROM silver_transactions
               GROUP BY merchant ORDER BY count(*) DESC, merchant LIMIT 10)
    UNION ALL SELECT 'fraud_cases', 1, amount FROM {{flagged_silver}} WHERE is_suspicious
)
SELECT table_name, count(n) AS row_count, coalesce(sum(n), 0)::BIGINT AS tx_count,
       coalesce(sum(total), 0)::DECIMAL(28, 2) AS total_amount
FROM unnest(['daily_summary', 'hourly_volume', 'category_average', 'account_profile',
             'top_merchants', 'fraud_cases']) gold(table_name)
LEFT JOIN groups USING (table_name)
GROUP BY ALL
