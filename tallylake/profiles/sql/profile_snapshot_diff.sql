WITH aged AS (SELECT DISTINCT *, dense_rank() OVER (ORDER BY snapshot_ts DESC) AS age FROM profile_snapshots)
SELECT account_id,
       CASE WHEN o.age IS NULL THEN 'inserted' WHEN n.age IS NULL THEN 'deleted' ELSE 'updated' END AS change,
       o.avg_amount AS old_avg_amount, n.avg_amount AS new_avg_amount,
       o.median_amount AS old_median_amount, n.median_amount AS new_median_amount,
       o.top_category AS old_top_category, n.top_category AS new_top_category
FROM (FROM aged WHERE age = 2) o
FULL JOIN (FROM aged WHERE age = 1) n USING (account_id)
WHERE change <> 'updated' OR (o.avg_amount, o.median_amount, o.top_category)
                             IS DISTINCT FROM (n.avg_amount, n.median_amount, n.top_category)
