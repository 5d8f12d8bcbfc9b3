SELECT account_id,
       (SELECT date_trunc('day', max(kafka_timestamp)) + INTERVAL 1 DAY FROM silver_transactions) AS snapshot_ts,
       ((2 * sum(cents) + count(*)) // (2 * count(*)) * 0.01)::DECIMAL(18, 2) AS avg_amount,
       (ceil(median(cents))::BIGINT * 0.01)::DECIMAL(18, 2) AS median_amount,
       first(category ORDER BY uses DESC, category) AS top_category
FROM (
    SELECT *, (amount * 100)::BIGINT AS cents, count(*) OVER (PARTITION BY account_id, category) AS uses
    FROM silver_transactions
)
GROUP BY account_id
