-- Silver after every batch, from all rows landed until then, compared with Silver one batch earlier.
WITH landed AS (
  SELECT transaction_id, account_id, amount, transaction_type, timestamp, NULL::TIMESTAMPTZ AS landed_at FROM bronze_transactions
  UNION ALL SELECT transaction_id, account_id, amount, transaction_type, timestamp, landed_at FROM bronze_landings
),
steps AS (
  SELECT landed_at, row_number() OVER (ORDER BY landed_at NULLS FIRST) AS step FROM (SELECT DISTINCT landed_at FROM landed)
),
silver AS (
  SELECT s.step, s.landed_at, l.* EXCLUDE (landed_at), make_timestamp(epoch_us(timestamp) - epoch_us(timestamp) % 3600000000) AS hour_window
  FROM landed l JOIN steps s ON l.landed_at IS NULL OR l.landed_at <= s.landed_at
  WHERE transaction_id IS NOT NULL AND account_id IS NOT NULL AND transaction_type IS NOT NULL
    AND timestamp IS NOT NULL AND amount > 0 AND isfinite(amount)
  QUALIFY row_number() OVER (PARTITION BY s.step, transaction_id ORDER BY timestamp, amount, account_id, transaction_type) = 1
),
hourly AS (
  SELECT step, transaction_type, hour_window, count(*) AS n, sum(amount::DECIMAL(28, 6))::DOUBLE AS total FROM silver GROUP BY ALL
),
earlier AS (SELECT step + 1 AS step, * EXCLUDE (step, landed_at) FROM silver),
later AS (SELECT * EXCLUDE (landed_at) FROM silver WHERE step > 1),
touched AS (
  SELECT DISTINCT step, transaction_type, hour_window
  FROM ((SELECT * FROM earlier EXCEPT SELECT * FROM later) UNION ALL (SELECT * FROM later EXCEPT SELECT * FROM earlier))
)
SELECT s.landed_at, t.transaction_type, t.hour_window,
       coalesce(b.n, 0) AS transactions_before, coalesce(b.total, 0) AS amount_before,
       coalesce(a.n, 0) AS transactions_after, coalesce(a.total, 0) AS amount_after
FROM touched t JOIN steps s USING (step)
LEFT JOIN hourly b ON b.step = t.step - 1 AND b.transaction_type = t.transaction_type AND b.hour_window = t.hour_window
LEFT JOIN hourly a ON a.step = t.step AND a.transaction_type = t.transaction_type AND a.hour_window = t.hour_window
