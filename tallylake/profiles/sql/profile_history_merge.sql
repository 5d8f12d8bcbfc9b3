WITH changed AS (
    SELECT DISTINCT * FROM profile_snapshots s
    WHERE snapshot_ts = (SELECT max(snapshot_ts) FROM profile_snapshots)
      AND NOT EXISTS (FROM profile_history h
                      WHERE h.account_id = s.account_id AND h.valid_from >= s.snapshot_ts)
      AND (avg_amount, median_amount, top_category) IS DISTINCT FROM (
          SELECT (h.avg_amount, h.median_amount, h.top_category) FROM profile_history h
          WHERE h.account_id = s.account_id AND h.valid_to IS NULL ORDER BY version_id DESC LIMIT 1)
)
SELECT h.account_id, version_id AS stored_version_id, h.avg_amount, h.median_amount, h.top_category,
       valid_from, coalesce(valid_to, snapshot_ts) AS valid_to,
       is_current AND snapshot_ts IS NULL AS is_current,
       CASE WHEN snapshot_ts IS NULL THEN 'kept' ELSE 'closed' END AS action
FROM profile_history h
LEFT JOIN changed c ON c.account_id = h.account_id AND h.valid_to IS NULL
UNION ALL
SELECT account_id, NULL, avg_amount, median_amount, top_category, snapshot_ts, NULL, true, 'opened'
FROM changed
