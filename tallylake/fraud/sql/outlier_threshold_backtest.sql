SELECT sigmas::DECIMAL(2, 1) AS sigmas, min_history, count(amount) AS flagged_count,
       count(DISTINCT account_id) AS flagged_accounts, count(*) FILTER (is_fraud) AS caught_count,
       coalesce(sum(amount) FILTER (is_fraud), 0)::DECIMAL(28, 2) AS caught_amount
FROM (SELECT sigmas, unnest([5, 10, 20]) AS min_history FROM unnest([2, 2.5, 3, 4, 5]) limits(sigmas))
LEFT JOIN {{flagged_silver}}
  ON prior_count >= min_history AND prior_stddev > 0 AND amount > prior_avg + sigmas * prior_stddev
GROUP BY ALL
