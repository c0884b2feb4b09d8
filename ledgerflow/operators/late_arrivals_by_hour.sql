-- Per event hour: rows, rows published more than 15 minutes late, largest lag in seconds.
SELECT make_timestamp(epoch_us("timestamp") - epoch_us("timestamp") % 3600000000) AS hour_start,
       CAST(count(*) AS BIGINT) AS "rows",
       CAST(count_if(epoch_us(publish_time) - epoch_us("timestamp") > 900000000) AS BIGINT) AS late_rows,
       max(epoch_us(publish_time) - epoch_us("timestamp")) / 1000000.0 AS max_lag_seconds
FROM bronze_transactions
WHERE "timestamp" IS NOT NULL
GROUP BY 1
