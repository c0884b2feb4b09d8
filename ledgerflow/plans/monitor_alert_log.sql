-- The monitor's flags over all rows landed until each batch, compared with those one batch earlier.
WITH landed AS (
  SELECT timestamp, account_id, amount, transaction_type, NULL::TIMESTAMPTZ AS landed_at FROM bronze_transactions
  UNION ALL SELECT timestamp, account_id, amount, transaction_type, landed_at FROM bronze_landings
),
steps AS (
  SELECT landed_at, row_number() OVER (ORDER BY landed_at NULLS FIRST) AS step FROM (SELECT DISTINCT landed_at FROM landed)
),
counts AS (
  SELECT s.step, make_timestamp(epoch_us(timestamp) - epoch_us(timestamp) % 3600000000) AS hour_start, count(*) AS row_count,
         count(*) FILTER (account_id IS NULL OR amount IS NULL OR transaction_type IS NULL) AS null_rows
  FROM landed l JOIN steps s ON l.landed_at IS NULL OR l.landed_at <= s.landed_at
  WHERE timestamp IS NOT NULL GROUP BY ALL
),
grid AS (
  SELECT step, unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start FROM counts GROUP BY step
),
filled AS (
  SELECT g.step, g.hour_start, coalesce(row_count, 0) AS row_count, coalesce(null_rows, 0) AS null_rows,
         null_rows / row_count AS null_rate
  FROM grid g LEFT JOIN counts c ON g.step = c.step AND g.hour_start = c.hour_start
),
flags AS (
  SELECT step, hour_start, row_count, null_rows,
         coalesce(row_count < 0.5 * avg(row_count) OVER day, false) AS volume_drop,
         coalesce(null_rate > avg(null_rate) OVER day + 0.05 + 1e-9, false) AS null_spike
  FROM filled
  WINDOW day AS (PARTITION BY step ORDER BY hour_start ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING)
),
alerts AS (
  SELECT step, hour_start, row_count, null_rows, 'volume_drop' AS alert, volume_drop AS raised FROM flags
  UNION ALL SELECT step, hour_start, row_count, null_rows, 'null_spike', null_spike FROM flags
)
SELECT s.landed_at, a.hour_start, a.alert, a.raised, a.row_count, a.null_rows
FROM alerts a JOIN steps s USING (step)
LEFT JOIN alerts b ON b.step = a.step - 1 AND b.hour_start = a.hour_start AND b.alert = a.alert
WHERE a.step > 1 AND a.raised <> coalesce(b.raised, false)
