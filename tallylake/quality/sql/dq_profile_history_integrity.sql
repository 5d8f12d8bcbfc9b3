WITH linked AS (
    SELECT *, lead(version_id) OVER versions AS next_version_id, lead(valid_from) OVER versions AS next_from
    FROM profile_history
    WINDOW versions AS (PARTITION BY account_id ORDER BY valid_from, version_id)
)
FROM (
    SELECT version_id,
           unnest([CASE WHEN valid_to <= valid_from THEN 'empty_interval' END,
                   CASE WHEN is_current <> (valid_to IS NULL) THEN 'wrong_flag' END,
                   CASE WHEN coalesce(valid_to, 'infinity') > next_from THEN 'overlap' END,
                   CASE WHEN valid_to < next_from THEN 'gap' END]) AS fault,
           account_id, next_version_id
    FROM linked
)
WHERE fault IS NOT NULL
