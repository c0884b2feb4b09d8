-- Ids whose survivor over both Bronze batches is new or differs from the survivor over the first.
WITH history AS (
    SELECT transaction_id, account_id, amount, transaction_type, "timestamp"
    FROM bronze_transactions
    WHERE transaction_id IS NOT NULL AND account_id IS NOT NULL AND transaction_type IS NOT NULL AND "timestamp" IS NOT NULL AND isfinite(amount) AND amount > 0
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id
        ORDER BY "timestamp", amount, account_id, transaction_type) = 1
), merged AS (
    SELECT transaction_id, account_id, amount, transaction_type, "timestamp"
    FROM (SELECT * FROM bronze_transactions UNION ALL SELECT * FROM bronze_arrivals)
    WHERE transaction_id IS NOT NULL AND account_id IS NOT NULL AND transaction_type IS NOT NULL AND "timestamp" IS NOT NULL AND isfinite(amount) AND amount > 0
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id
        ORDER BY "timestamp", amount, account_id, transaction_type) = 1
)
SELECT m.transaction_id,
       CASE WHEN h.transaction_id IS NULL THEN 'new' ELSE 'replaced' END AS change,
       h."timestamp" AS old_timestamp,
       m."timestamp" AS new_timestamp
FROM merged m LEFT JOIN history h USING (transaction_id)
WHERE h.transaction_id IS NULL
   OR h.account_id IS DISTINCT FROM m.account_id OR h.amount IS DISTINCT FROM m.amount
   OR h.transaction_type IS DISTINCT FROM m.transaction_type OR h."timestamp" IS DISTINCT FROM m."timestamp"
