WITH outcomes AS (
    SELECT *, row_number() OVER runs
              - row_number() OVER (PARTITION BY layer, status ORDER BY started_at, run_id) AS series,
           lead(started_at) OVER runs AS next_start
    FROM (SELECT DISTINCT * FROM job_runs WHERE status IN ('failed', 'succeeded'))
    WINDOW runs AS (PARTITION BY layer ORDER BY started_at, run_id)
)
SELECT layer, first(run_id ORDER BY started_at, run_id) AS first_run_id,
       min(started_at) AS first_failed_at, max(started_at) AS last_failed_at, count(*) AS failed_runs,
       string_split(first(error_text ORDER BY started_at, run_id), chr(10))[1] AS cause,
       last(next_start ORDER BY started_at, run_id) AS recovered_at
FROM outcomes
WHERE status = 'failed'
GROUP BY layer, series
