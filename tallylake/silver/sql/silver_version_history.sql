WITH net AS (
    SELECT commit_version, transaction_id, max(committed_at) AS committed_at, count(*) AS changes,
           first(was ORDER BY change_id) AS was, last(now ORDER BY change_id) AS now
    FROM {{row_transitions}}
    GROUP BY ALL
), versions AS (
    SELECT commit_version, max(committed_at) AS committed_at, sum(changes)::BIGINT AS change_count,
           count(*) FILTER (was IS NULL AND now IS NOT NULL) AS rows_inserted,
           count(*) FILTER (was IS NOT NULL AND now IS NOT NULL AND was IS DISTINCT FROM now)
               AS rows_updated,
           count(*) FILTER (was IS NOT NULL AND now IS NULL) AS rows_deleted,
           coalesce(sum(now.amount), 0) - coalesce(sum(was.amount), 0) AS gained
    FROM net
    GROUP BY ALL
)
SELECT * EXCLUDE (gained),
       ((SELECT count(*) FROM silver_transactions)
        + sum(rows_inserted - rows_deleted) OVER so_far)::BIGINT AS row_count,
       ((SELECT coalesce(sum(amount), 0) FROM silver_transactions)
        + sum(gained) OVER so_far)::DECIMAL(28, 2) AS total_amount
FROM versions
WINDOW so_far AS (ORDER BY commit_version)
