SELECT transaction_id, account_id, event_ts, event_ts::DATE AS event_date, amount, merchant,
       seconds_since_last, km_from_last,
       concat_ws(',', CASE WHEN is_amount_outlier THEN 'amount_outlier' END,
                      CASE WHEN is_distant_location THEN 'distant_location' END) AS reasons,
       is_fraud
FROM {{flagged_silver}}
WHERE is_suspicious
