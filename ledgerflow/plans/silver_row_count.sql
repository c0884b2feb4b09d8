-- Silver row count: distinct transaction ids having at least one valid row.
SELECT CAST(count(DISTINCT transaction_id) AS BIGINT) AS "count"
FROM bronze_transactions
WHERE transaction_id IS NOT NULL AND account_id IS NOT NULL
  AND transaction_type IS NOT NULL AND "timestamp" IS NOT NULL
  AND isfinite(amount) AND amount > 0
