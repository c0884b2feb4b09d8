-- Null counts and shares for each Bronze column.
WITH c AS (
    SELECT count(*) AS n,
           count_if(transaction_id IS NULL) AS c1, count_if(account_id IS NULL) AS c2,
           count_if(amount IS NULL) AS c3, count_if(transaction_type IS NULL) AS c4,
           count_if("timestamp" IS NULL) AS c5, count_if(data IS NULL) AS c6,
           count_if(message_id IS NULL) AS c7, count_if(publish_time IS NULL) AS c8
    FROM bronze_transactions
)
SELECT column_name, CAST(null_rows AS BIGINT) AS null_rows, CASE WHEN n > 0 THEN null_rows / n END AS null_share
FROM (
    SELECT 'transaction_id' AS column_name, c1 AS null_rows, n FROM c
    UNION ALL SELECT 'account_id', c2, n FROM c
    UNION ALL SELECT 'amount', c3, n FROM c
    UNION ALL SELECT 'transaction_type', c4, n FROM c
    UNION ALL SELECT 'timestamp', c5, n FROM c
    UNION ALL SELECT 'data', c6, n FROM c
    UNION ALL SELECT 'message_id', c7, n FROM c
    UNION ALL SELECT 'publish_time', c8, n FROM c
)
