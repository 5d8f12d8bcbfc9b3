SELECT rule_name,
       count(*) FILTER (alert AND is_fraud) AS true_positives,
       count(*) FILTER (alert AND NOT is_fraud) AS false_positives,
       count(*) FILTER (NOT alert AND is_fraud) AS false_negatives,
       count(*) FILTER (NOT alert AND NOT is_fraud) AS true_negatives,
       true_positives / nullif(true_positives + false_positives, 0) AS precision_ratio,
       true_positives / nullif(true_positives + false_negatives, 0) AS recall_ratio,
       coalesce(sum(amount) FILTER (alert AND is_fraud), 0)::DECIMAL(28, 2) AS caught_amount,
       coalesce(sum(amount) FILTER (NOT alert AND is_fraud), 0)::DECIMAL(28, 2) AS missed_amount
FROM (
    SELECT rule_name, is_fraud, amount,
           CASE rule_name WHEN 'amount_outlier' THEN is_amount_outlier
                          WHEN 'distant_location' THEN is_distant_location
                          WHEN 'either' THEN is_suspicious
                          ELSE is_amount_outlier AND is_distant_location END AS alert
    FROM unnest(['amount_outlier', 'distant_location', 'either', 'both']) rules(rule_name)
    LEFT JOIN {{flagged_silver}} ON is_fraud IS NOT NULL
)
GROUP BY rule_name
