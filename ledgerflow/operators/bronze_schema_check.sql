-- Every Bronze row with the required columns it leaves NULL, in declared order.
WITH r AS (
    SELECT transaction_id, message_id, list_filter([
        CASE WHEN transaction_id IS NULL THEN 'transaction_id' END,
        CASE WHEN account_id IS NULL THEN 'account_id' END,
        CASE WHEN amount IS NULL THEN 'amount' END,
        CASE WHEN transaction_type IS NULL THEN 'transaction_type' END,
        CASE WHEN "timestamp" IS NULL THEN 'timestamp' END
    ], lambda x: x IS NOT NULL) AS violations
    FROM bronze_transactions
)
SELECT transaction_id, message_id, len(violations) = 0 AS accepted, violations FROM r
