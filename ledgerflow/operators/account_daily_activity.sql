-- Per account and UTC day of Silver: transactions, exact amount sum, distinct types.
WITH silver AS (
    SELECT transaction_id, account_id, amount, transaction_type, "timestamp"
    FROM bronze_transactions
    WHERE transaction_id IS NOT NULL AND account_id IS NOT NULL AND transaction_type IS NOT NULL AND "timestamp" IS NOT NULL AND isfinite(amount) AND amount > 0
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id
        ORDER BY "timestamp", amount, account_id, transaction_type) = 1
)
SELECT account_id, CAST(make_timestamp(epoch_us("timestamp")) AS DATE) AS event_date,
       CAST(count(*) AS BIGINT) AS transactions,
       CAST(sum(CAST(amount AS DECIMAL(38, 6))) AS DOUBLE) AS total_amount,
       CAST(count(DISTINCT transaction_type) AS BIGINT) AS distinct_types
FROM silver
GROUP BY 1, 2
