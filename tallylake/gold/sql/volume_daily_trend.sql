SELECT *, (sum(tx_count) OVER week)::BIGINT AS tx_count_7d,
       (sum(total_amount) OVER week)::DECIMAL(28, 2) AS total_amount_7d,
       100 * (tx_count - sum(tx_count) OVER week_ago) / sum(tx_count) OVER week_ago AS week_change_pct
FROM (SELECT event_ts::DATE AS event_date, count(*) AS tx_count,
             sum(amount)::DECIMAL(28, 2) AS total_amount
      FROM silver_transactions GROUP BY ALL)
WINDOW week AS (ORDER BY event_date RANGE INTERVAL 6 DAYS PRECEDING),
       week_ago AS (ORDER BY event_date RANGE BETWEEN INTERVAL 7 DAYS PRECEDING AND INTERVAL 7 DAYS PRECEDING)
