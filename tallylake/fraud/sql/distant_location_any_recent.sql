WITH located AS (FROM silver_transactions WHERE abs(lat) <= 90 AND abs(lon) <= 180)
SELECT t.transaction_id, t.account_id, o.transaction_id AS other_transaction_id,
       (epoch_us(t.event_ts) - epoch_us(o.event_ts)) / 1e6 AS seconds_apart,
       2 * 6371.0088 * asin(least(1, sqrt(sin(radians(t.lat - o.lat) / 2) ^ 2
           + cos(radians(t.lat)) * cos(radians(o.lat)) * sin(radians(t.lon - o.lon) / 2) ^ 2))) AS km_apart
FROM located t
JOIN located o ON o.account_id = t.account_id AND o.event_ts <= t.event_ts
                  AND epoch_us(o.event_ts) > epoch_us(t.event_ts) - 1800000000
WHERE (o.event_ts, o.transaction_id) < (t.event_ts, t.transaction_id) AND km_apart > 500
QUALIFY row_number() OVER (PARTITION BY t.transaction_id
                           ORDER BY o.event_ts DESC, o.transaction_id DESC) = 1
