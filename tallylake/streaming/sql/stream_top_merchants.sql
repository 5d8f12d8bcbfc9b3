SELECT merchant_category,
       (row_number() OVER (PARTITION BY merchant_category ORDER BY count(*) DESC, merchant))::INT
           AS merchant_rank,
       merchant, count(*) AS message_count, count(*) FILTER (labelled) AS labelled_count
FROM (SELECT merchant, labelled, coalesce(merchant_category, 'unknown') AS merchant_category
      FROM {{message_records}} LEFT JOIN merchants USING (merchant))
WHERE merchant IS NOT NULL
GROUP BY merchant_category, merchant
QUALIFY merchant_rank <= 10
