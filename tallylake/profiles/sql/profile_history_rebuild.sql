SELECT account_id, (row_number() OVER versions)::INT AS version_number,
       avg_amount, median_amount, top_category, snapshot_ts AS valid_from,
       lead(snapshot_ts) OVER versions AS valid_to, valid_to IS NULL AS is_current
FROM (
    FROM profile_snapshots
    QUALIFY (avg_amount, median_amount, top_category) IS DISTINCT FROM
        lag((avg_amount, median_amount, top_category)) OVER (PARTITION BY account_id ORDER BY snapshot_ts)
)
WINDOW versions AS (PARTITION BY account_id ORDER BY snapshot_ts)
