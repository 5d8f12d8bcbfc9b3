SELECT * EXCLUDE (op, change_id, commit_version, committed_at), commit_version AS last_version
FROM {{row_states}}
WHERE commit_version IS NULL OR commit_version <= (
    SELECT max(commit_version) FROM silver_changes
    WHERE committed_at <= TIMESTAMPTZ '2024-12-28 00:00:00+00')
QUALIFY op = 'upsert' AND row_number() OVER (
    PARTITION BY transaction_id ORDER BY commit_version DESC NULLS LAST, change_id DESC) = 1
