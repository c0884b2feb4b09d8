-- Per repeated transaction id: rows, deliveries, versions and valid versions.
WITH v AS (
    SELECT transaction_id, account_id, amount, transaction_type, "timestamp",
           coalesce(transaction_id IS NOT NULL AND account_id IS NOT NULL AND transaction_type IS NOT NULL AND "timestamp" IS NOT NULL AND isfinite(amount) AND amount > 0, false) AS valid,
           count(*) AS n, count(DISTINCT message_id) AS d
    FROM bronze_transactions
    GROUP BY ALL
)
SELECT transaction_id, CAST(sum(n) AS BIGINT) AS "rows", CAST(sum(d) AS BIGINT) AS deliveries,
       CAST(count(*) AS BIGINT) AS versions, CAST(count_if(valid) AS BIGINT) AS valid_versions,
       count_if(valid) > 1 AS conflicting
FROM v
GROUP BY transaction_id
HAVING sum(n) > 1
