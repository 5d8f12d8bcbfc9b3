SELECT transaction_id, t.account_id, event_ts, version_id, valid_from,
       avg_amount, median_amount, top_category
FROM silver_transactions t
LEFT JOIN profile_history h ON h.account_id = t.account_id AND valid_from <= event_ts
                               AND event_ts < coalesce(valid_to, 'infinity')
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY valid_from DESC, version_id DESC) = 1
