-- Per UTC event date: Bronze rows, invalid rows, valid ids and repeated valid rows.
WITH r AS (
    SELECT CAST(make_timestamp(epoch_us("timestamp")) AS DATE) AS event_date, transaction_id,
           coalesce(transaction_id IS NOT NULL AND account_id IS NOT NULL AND transaction_type IS NOT NULL AND "timestamp" IS NOT NULL AND isfinite(amount) AND amount > 0, false) AS valid
    FROM bronze_transactions
)
SELECT event_date, CAST(count(*) AS BIGINT) AS bronze_rows,
       CAST(count_if(NOT valid) AS BIGINT) AS invalid_rows,
       CAST(count(DISTINCT CASE WHEN valid THEN transaction_id END) AS BIGINT) AS valid_ids,
       CAST(count(*) - count_if(NOT valid) - count(DISTINCT CASE WHEN valid THEN transaction_id END) AS BIGINT) AS repeat_rows
FROM r
GROUP BY event_date
