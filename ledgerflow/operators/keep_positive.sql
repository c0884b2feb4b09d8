-- Bronze rows whose amount is finite and above zero.
SELECT transaction_id, account_id, amount, transaction_type, "timestamp", data, message_id, publish_time
FROM bronze_transactions
WHERE isfinite(amount) AND amount > 0
