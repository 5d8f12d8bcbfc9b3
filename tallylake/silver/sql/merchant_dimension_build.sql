WITH traffic AS (
    SELECT merchant, first(category ORDER BY uses DESC, category) AS observed_category, sum(uses) AS uses
    FROM (SELECT merchant, category, count(*) AS uses FROM silver_transactions GROUP BY ALL)
    GROUP BY ALL
)
SELECT merchant, coalesce(m.merchant_category, observed_category, 'unknown') AS merchant_category,
       observed_category, coalesce(uses, 0)::BIGINT AS tx_count, m.merchant IS NOT NULL AS is_listed
FROM traffic
FULL JOIN merchants m USING (merchant)
