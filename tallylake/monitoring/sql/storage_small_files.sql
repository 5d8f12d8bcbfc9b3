SELECT regexp_replace(object_path, '/[^/]*$', '') AS folder, count(*) AS file_count,
       sum(size_bytes)::BIGINT AS total_bytes, count(*) FILTER (size_bytes < 33554432) AS small_file_count,
       greatest(1, (total_bytes + 134217727) // 134217728) AS target_file_count,
       file_count > 2 * target_file_count AS needs_compaction
FROM storage_objects
WHERE object_path LIKE '%/%.parquet' AND NOT regexp_matches(object_path, '(^|/)_')
GROUP BY folder
