-- The whole Bronze table.
SELECT transaction_id, account_id, amount, transaction_type, "timestamp", data, message_id, publish_time
FROM bronze_transactions
