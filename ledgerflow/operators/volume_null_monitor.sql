-- Hourly Bronze volume and null rate against the 24 preceding hours.
WITH h AS (
    SELECT make_timestamp(epoch_us("timestamp") - epoch_us("timestamp") % 3600000000) AS hour_start,
           count(*) AS row_count,
           count_if(account_id IS NULL OR amount IS NULL OR transaction_type IS NULL) AS null_rows
    FROM bronze_transactions
    WHERE "timestamp" IS NOT NULL
    GROUP BY 1
), grid AS (
    SELECT unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start FROM h
), f AS (
    SELECT g.hour_start, CAST(coalesce(h.row_count, 0) AS BIGINT) AS row_count,
           CAST(coalesce(h.null_rows, 0) AS BIGINT) AS null_rows,
           CASE WHEN coalesce(h.row_count, 0) > 0 THEN h.null_rows / h.row_count END AS null_rate
    FROM grid g LEFT JOIN h USING (hour_start)
), b AS (
    SELECT *,
           avg(row_count) OVER w AS baseline_count,
           avg(null_rate) OVER w AS baseline_null_rate
    FROM f
    WINDOW w AS (ORDER BY hour_start ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING)
)
SELECT hour_start, row_count, null_rows, null_rate, baseline_count, baseline_null_rate,
       coalesce(row_count < 0.5 * baseline_count, false) AS volume_drop,
       coalesce(null_rate > baseline_null_rate + 0.05, false) AS null_spike
FROM b
