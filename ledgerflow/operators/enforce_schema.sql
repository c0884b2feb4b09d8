-- Bronze rows with every required column present.
SELECT transaction_id, account_id, amount, transaction_type, "timestamp", data, message_id, publish_time
FROM bronze_transactions
WHERE transaction_id IS NOT NULL AND account_id IS NOT NULL AND amount IS NOT NULL
  AND transaction_type IS NOT NULL AND "timestamp" IS NOT NULL
