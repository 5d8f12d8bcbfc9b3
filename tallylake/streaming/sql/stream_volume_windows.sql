WITH windows AS (
    SELECT amount, kafka_timestamp, unnest(['hour', 'day']) AS grain,
           unnest([date_trunc('hour', event_ts), date_trunc('day', event_ts)]) AS window_start,
           unnest([INTERVAL 2 HOURS, INTERVAL 25 HOURS]) AS open_for
    FROM silver_transactions
)
SELECT grain, window_start, count(*) FILTER (NOT late) AS tx_count,
       coalesce(sum(amount) FILTER (NOT late), 0)::DECIMAL(28, 2) AS total_amount,
       count(*) FILTER (late) AS late_count,
       coalesce(sum(amount) FILTER (late), 0)::DECIMAL(28, 2) AS late_amount
FROM (SELECT *, kafka_timestamp > window_start + open_for AS late FROM windows)
GROUP BY ALL
