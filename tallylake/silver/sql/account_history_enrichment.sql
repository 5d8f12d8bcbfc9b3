SELECT transaction_id, account_id, kafka_timestamp, coalesce(known, 0) AS history_count,
       account_avg_amount, account_median_amount,
       CASE WHEN isfinite(amount) THEN amount / account_median_amount END AS amount_to_median
FROM bronze_transactions
LEFT JOIN (SELECT account_id, count(*) AS known, avg(amount) AS account_avg_amount,
                  median(amount::DOUBLE) AS account_median_amount
           FROM silver_transactions GROUP BY ALL) USING (account_id)
