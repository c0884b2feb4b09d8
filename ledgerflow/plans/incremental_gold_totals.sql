-- Gold totals after the incremental merge, over the Silver of both Bronze batches.
WITH bronze AS (
    SELECT * FROM bronze_transactions UNION ALL SELECT * FROM bronze_arrivals
), silver AS (
    SELECT transaction_id, account_id, amount, transaction_type, "timestamp"
    FROM bronze
    WHERE transaction_id IS NOT NULL AND account_id IS NOT NULL AND transaction_type IS NOT NULL AND "timestamp" IS NOT NULL AND isfinite(amount) AND amount > 0
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id
        ORDER BY "timestamp", amount, account_id, transaction_type) = 1
)
SELECT transaction_type, CAST(count(*) AS BIGINT) AS total_transactions,
       CAST(sum(CAST(amount AS DECIMAL(38, 6))) AS DOUBLE) AS total_amount
FROM silver
GROUP BY transaction_type
