-- The rows of `transactions`, which the enclosing statement defines, with history and flags.
SELECT *,
       CASE WHEN abs(lat) <= 90 AND abs(lon) <= 180 AND abs(last_lat) <= 90 AND abs(last_lon) <= 180
            THEN 2 * 6371.0088 * asin(least(1, sqrt(sin(radians(lat - last_lat) / 2) ^ 2
                 + cos(radians(lat)) * cos(radians(last_lat)) * sin(radians(lon - last_lon) / 2) ^ 2)))
       END AS km_from_last,
       prior_count >= 5 AND prior_stddev > 0 AND amount > prior_avg + 3 * prior_stddev
           AS is_amount_outlier,
       coalesce(seconds_since_last < 1800 AND km_from_last > 500, false) AS is_distant_location,
       is_amount_outlier OR is_distant_location AS is_suspicious
FROM (
    SELECT *,
           (epoch_us(event_ts) - lag(epoch_us(event_ts)) OVER timeline) / 1e6 AS seconds_since_last,
           lag(lat) OVER timeline AS last_lat,
           lag(lon) OVER timeline AS last_lon,
           count(*) OVER earlier AS prior_count,
           avg(amount) OVER earlier AS prior_avg,
           CASE WHEN prior_count > 1 AND min(amount) OVER earlier = max(amount) OVER earlier THEN 0
                ELSE stddev_samp(amount) OVER earlier END AS prior_stddev,
           count(*) OVER (PARTITION BY account_id ORDER BY epoch_us(event_ts)
                          RANGE 86399999999 PRECEDING) AS tx_count_24h
    FROM transactions
    WINDOW timeline AS (PARTITION BY account_id ORDER BY event_ts, transaction_id),
           earlier AS (timeline ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
