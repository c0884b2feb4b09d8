-- Each transaction id of bronze_arrivals as new, redelivery or revision.
WITH flagged AS (
    SELECT a.transaction_id, EXISTS (
        SELECT 1 FROM bronze_transactions h
        WHERE h.transaction_id IS NOT DISTINCT FROM a.transaction_id
          AND h.account_id IS NOT DISTINCT FROM a.account_id
          AND h.amount IS NOT DISTINCT FROM a.amount
          AND h.transaction_type IS NOT DISTINCT FROM a.transaction_type
          AND h."timestamp" IS NOT DISTINCT FROM a."timestamp"
          AND h.data IS NOT DISTINCT FROM a.data
          AND h.message_id IS NOT DISTINCT FROM a.message_id
          AND h.publish_time IS NOT DISTINCT FROM a.publish_time) AS redelivered
    FROM bronze_arrivals a
)
SELECT transaction_id,
       CASE WHEN NOT EXISTS (SELECT 1 FROM bronze_transactions h WHERE h.transaction_id = f.transaction_id) THEN 'new'
            WHEN bool_and(redelivered) THEN 'redelivery'
            ELSE 'revision' END AS class,
       CAST(count(*) AS BIGINT) AS arrival_rows
FROM flagged f
GROUP BY transaction_id
