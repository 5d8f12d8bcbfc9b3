SELECT d.*, count(amount) AS prior_count, avg(amount) AS prior_avg_amount,
       median(amount::DOUBLE) AS prior_median_amount
FROM (SELECT account_id, event_ts::DATE AS event_date, count(*) AS day_count
      FROM silver_transactions GROUP BY ALL) d
LEFT JOIN silver_transactions t ON t.account_id = d.account_id AND t.event_ts::DATE < d.event_date
GROUP BY ALL
