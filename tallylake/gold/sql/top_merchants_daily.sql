SELECT event_date,
       (row_number() OVER (PARTITION BY event_date ORDER BY count(*) DESC, merchant))::INT AS merchant_rank,
       merchant, count(*) AS tx_count, sum(amount)::DECIMAL(28, 2) AS total_amount,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY event_date) AS day_share_pct
FROM (SELECT *, event_ts::DATE AS event_date FROM silver_transactions)
GROUP BY event_date, merchant
QUALIFY merchant_rank <= 10
