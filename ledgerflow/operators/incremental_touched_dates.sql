-- Dates holding a valid row of an id that has a valid arrival row not repeating history exactly.
WITH a AS (
    SELECT DISTINCT a.transaction_id
    FROM bronze_arrivals a
    WHERE a.transaction_id IS NOT NULL AND a.account_id IS NOT NULL AND a.transaction_type IS NOT NULL AND a."timestamp" IS NOT NULL AND isfinite(a.amount) AND a.amount > 0
      AND NOT EXISTS (
        SELECT 1 FROM bronze_transactions h
        WHERE h.transaction_id IS NOT DISTINCT FROM a.transaction_id
          AND h.account_id IS NOT DISTINCT FROM a.account_id
          AND h.amount IS NOT DISTINCT FROM a.amount
          AND h.transaction_type IS NOT DISTINCT FROM a.transaction_type
          AND h."timestamp" IS NOT DISTINCT FROM a."timestamp"
          AND h.data IS NOT DISTINCT FROM a.data
          AND h.message_id IS NOT DISTINCT FROM a.message_id
          AND h.publish_time IS NOT DISTINCT FROM a.publish_time)
), v AS (
    SELECT transaction_id, "timestamp" FROM bronze_transactions WHERE transaction_id IS NOT NULL AND account_id IS NOT NULL AND transaction_type IS NOT NULL AND "timestamp" IS NOT NULL AND isfinite(amount) AND amount > 0
    UNION ALL
    SELECT transaction_id, "timestamp" FROM bronze_arrivals WHERE transaction_id IS NOT NULL AND account_id IS NOT NULL AND transaction_type IS NOT NULL AND "timestamp" IS NOT NULL AND isfinite(amount) AND amount > 0
)
SELECT CAST(make_timestamp(epoch_us("timestamp")) AS DATE) AS event_date,
       CAST(count(DISTINCT transaction_id) AS BIGINT) AS ids
FROM v
WHERE transaction_id IN (SELECT transaction_id FROM a)
GROUP BY 1
