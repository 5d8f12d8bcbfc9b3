SELECT transaction_id, account_id, seconds_since_last, km_from_last, is_distant_location
FROM {{flagged_silver}}
