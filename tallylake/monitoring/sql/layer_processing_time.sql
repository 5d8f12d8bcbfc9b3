SELECT layer, started_at::DATE AS run_date, count(*) AS run_count,
       count(*) FILTER (status = 'failed') AS failed_count, count(took) AS timed_count,
       avg(took) AS avg_seconds, list(took ORDER BY took)[(timed_count * 95 + 99) // 100] AS p95_seconds,
       max(took) AS max_seconds,
       sum(input_rows) FILTER (took IS NOT NULL)
           / nullif(sum(took) FILTER (input_rows IS NOT NULL), 0) AS rows_per_second
FROM (SELECT DISTINCT *, CASE WHEN status = 'succeeded' AND finished_at >= started_at
                              THEN (epoch_us(finished_at) - epoch_us(started_at)) / 1e6 END AS took
      FROM job_runs)
GROUP BY layer, run_date
