-- Per hour, Silver ids without a copy published within 15 minutes, or whose first such copy is another version.
WITH valid AS (
  SELECT transaction_id, timestamp, amount, account_id, transaction_type, publish_time, message_id,
         publish_time <= timestamp + INTERVAL 15 MINUTE AS in_time
  FROM bronze_transactions
  WHERE transaction_id IS NOT NULL AND account_id IS NOT NULL AND transaction_type IS NOT NULL
    AND timestamp IS NOT NULL AND amount > 0 AND isfinite(amount)
),
ranked AS (
  SELECT *,
         row_number() OVER (PARTITION BY transaction_id ORDER BY timestamp, amount, account_id, transaction_type) AS batch_place,
         row_number() OVER (PARTITION BY transaction_id ORDER BY in_time DESC, publish_time, message_id) AS stream_place
  FROM valid
)
SELECT make_timestamp(epoch_us(b.timestamp) - epoch_us(b.timestamp) % 3600000000) AS hour_start,
       count(*) AS silver_ids,
       count(*) FILTER (NOT s.in_time) AS missing_ids,
       count(*) FILTER (s.in_time AND (b.timestamp, b.amount, b.account_id, b.transaction_type)
                                   <> (s.timestamp, s.amount, s.account_id, s.transaction_type)) AS changed_ids
FROM ranked b JOIN ranked s ON b.transaction_id = s.transaction_id AND b.batch_place = 1 AND s.stream_place = 1
GROUP BY 1
