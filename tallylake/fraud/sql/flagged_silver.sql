-- Silver with history and flags.
WITH transactions AS (FROM silver_transactions)
FROM {{flagged}}
