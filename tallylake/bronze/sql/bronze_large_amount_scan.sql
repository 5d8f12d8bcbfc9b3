SELECT transaction_id, account_id, amount, merchant, "timestamp", is_fraud, kafka_timestamp,
       try(make_date(ingestion_year, ingestion_month, ingestion_day)) AS ingestion_date
FROM bronze_transactions
WHERE isfinite(amount) AND amount > 500
  AND ingestion_date BETWEEN DATE '2024-12-30' AND DATE '2025-01-02'
