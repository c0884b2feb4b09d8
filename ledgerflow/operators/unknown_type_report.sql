-- Transaction type values outside the four known ones.
SELECT transaction_type, CAST(count(*) AS BIGINT) AS "rows",
       CAST(count_if(coalesce(transaction_id IS NOT NULL AND account_id IS NOT NULL AND transaction_type IS NOT NULL AND "timestamp" IS NOT NULL AND isfinite(amount) AND amount > 0, false)) AS BIGINT) AS valid_rows,
       CAST(count(DISTINCT transaction_id) AS BIGINT) AS ids
FROM bronze_transactions
WHERE transaction_type IS NULL OR transaction_type NOT IN ('DEPOSIT', 'WITHDRAWAL', 'PAYMENT', 'TRANSFER')
GROUP BY transaction_type
