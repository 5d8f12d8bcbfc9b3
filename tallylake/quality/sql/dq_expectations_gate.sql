WITH checks AS (
    SELECT unnest([
        ('not_null', 'transaction_id', count(*), count(*) - count(transaction_id)),
        ('not_null', 'account_id', count(*), count(*) - count(account_id)),
        ('not_null', 'transaction_type', count(*), count(*) - count(transaction_type)),
        ('not_null', 'amount', count(*), count(*) - count(amount)),
        ('not_null', 'merchant', count(*), count(*) - count(merchant)),
        ('not_null', 'category', count(*), count(*) - count(category)),
        ('not_null', 'timestamp', count(*), count(*) - count("timestamp")),
        ('in_range', 'amount', count(amount), count(*) FILTER (amount <= 0 OR NOT isfinite(amount))),
        ('in_range', 'lat', count(location['lat']), count(*) FILTER (abs(location['lat']) > 90)),
        ('in_range', 'lon', count(location['lon']), count(*) FILTER (abs(location['lon']) > 180)),
        ('in_set', 'transaction_type', count(transaction_type),
         count(*) FILTER (transaction_type NOT IN ('debit', 'credit', 'transfer'))),
        ('in_set', 'category', count(category),
         count(*) FILTER (category NOT IN ('food', 'transport', 'entertainment', 'utilities',
                                           'shopping', 'health', 'education', 'bills', 'investment'))),
        ('unique', 'transaction_id', count(transaction_id),
         count(transaction_id) - count(DISTINCT transaction_id))
    ]) AS outcome
    FROM bronze_transactions
)
SELECT outcome[1] AS expectation, outcome[2] AS column_name, outcome[3] AS checked_rows,
       outcome[4] AS failed_rows, 100 * failed_rows / nullif(checked_rows, 0) AS failed_pct,
       100 * failed_rows <= checked_rows AS passed, bool_and(passed) OVER () AS suite_passed
FROM checks
