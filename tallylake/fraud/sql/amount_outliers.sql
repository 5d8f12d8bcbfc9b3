SELECT transaction_id, account_id, amount, prior_count, prior_avg, prior_stddev, is_amount_outlier
FROM {{flagged_silver}}
