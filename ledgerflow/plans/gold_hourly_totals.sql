-- Gold hourly: Silver rows and their exact amount sum per type and UTC hour.
WITH valid AS (
    SELECT transaction_id, account_id, amount, transaction_type, "timestamp"
    FROM bronze_transactions
    WHERE transaction_id IS NOT NULL AND account_id IS NOT NULL
      AND transaction_type IS NOT NULL AND "timestamp" IS NOT NULL
      AND isfinite(amount) AND amount > 0
), silver AS (
    SELECT * FROM valid
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id
        ORDER BY "timestamp", amount, account_id, transaction_type) = 1
)
SELECT transaction_type,
       CAST(count(*) AS BIGINT) AS total_transactions,
       CAST(sum(CAST(amount AS DECIMAL(38, 6))) AS DOUBLE) AS total_amount,
       make_timestamp(epoch_us("timestamp") - epoch_us("timestamp") % 3600000000) AS hour_window
FROM silver
GROUP BY ALL
