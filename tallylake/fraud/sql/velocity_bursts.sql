WITH gaps AS (
    SELECT *, epoch_us(event_ts) - lag(epoch_us(event_ts))
        OVER (PARTITION BY account_id ORDER BY event_ts) AS gap
    FROM silver_transactions
), numbered AS (
    SELECT *, count(*) FILTER (gap >= 1800000000)
        OVER (PARTITION BY account_id ORDER BY event_ts) AS series
    FROM gaps
)
SELECT account_id, min(event_ts) AS burst_start, max(event_ts) AS burst_end, count(*) AS tx_count,
       sum(amount)::DECIMAL(28, 2) AS total_amount, count(DISTINCT merchant) AS merchant_count,
       count(*) FILTER (is_fraud) AS labelled_count
FROM numbered
GROUP BY account_id, series
HAVING tx_count >= 3
