WITH dated AS (SELECT *, modified_at::DATE AS growth_date FROM storage_objects),
days AS (
    SELECT bucket, growth_date, count(size_bytes) AS files_added,
           coalesce(sum(size_bytes), 0)::BIGINT AS bytes_added
    FROM (SELECT bucket,
                 unnest(generate_series(min(growth_date), max(growth_date), INTERVAL 1 DAY))::DATE AS growth_date
          FROM dated GROUP BY bucket)
    LEFT JOIN dated USING (bucket, growth_date)
    GROUP BY ALL
)
SELECT *, (sum(files_added) OVER so_far)::BIGINT AS total_files,
       (sum(bytes_added) OVER so_far)::BIGINT AS total_bytes,
       bytes_added / nullif(avg(bytes_added) OVER (so_far ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING), 0)
           AS growth_ratio,
       coalesce(growth_ratio > 2, false) AS is_excessive
FROM days
WINDOW so_far AS (PARTITION BY bucket ORDER BY growth_date)
