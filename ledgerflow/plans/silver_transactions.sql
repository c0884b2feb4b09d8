-- Silver over bronze_transactions: valid rows only, one per transaction_id,
-- the survivor earliest by (timestamp, amount, account_id, transaction_type).
WITH valid AS (
    SELECT transaction_id, account_id, amount, transaction_type, "timestamp"
    FROM bronze_transactions
    WHERE transaction_id IS NOT NULL AND account_id IS NOT NULL
      AND transaction_type IS NOT NULL AND "timestamp" IS NOT NULL
      AND isfinite(amount) AND amount > 0
), ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY transaction_id
        ORDER BY "timestamp", amount, account_id, transaction_type) AS rn
    FROM valid
)
SELECT transaction_id, account_id, amount, transaction_type, "timestamp"
FROM ranked
WHERE rn = 1
