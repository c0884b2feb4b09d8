-- Each rule's failing rows and ids, with every column as text beside its name.
WITH cells AS (
  SELECT 'transaction_id' AS column_name, transaction_id AS value, NULL::DOUBLE AS number, transaction_id, message_id FROM bronze_transactions
  UNION ALL SELECT 'account_id', account_id, NULL, transaction_id, message_id FROM bronze_transactions
  UNION ALL SELECT 'transaction_type', transaction_type, NULL, transaction_id, message_id FROM bronze_transactions
  UNION ALL SELECT 'data', data, NULL, transaction_id, message_id FROM bronze_transactions
  UNION ALL SELECT 'amount', amount::VARCHAR, amount, transaction_id, message_id FROM bronze_transactions
  UNION ALL SELECT 'timestamp', timestamp::VARCHAR, NULL, transaction_id, message_id FROM bronze_transactions
  UNION ALL SELECT 'message_id', message_id::VARCHAR, NULL, transaction_id, message_id FROM bronze_transactions
  UNION ALL SELECT 'publish_time', publish_time::VARCHAR, NULL, transaction_id, message_id FROM bronze_transactions
),
shared AS (
  SELECT column_name, value FROM cells WHERE value IS NOT NULL GROUP BY ALL HAVING count(DISTINCT message_id) > 1
),
judged AS (
  SELECT *, CASE
    WHEN kind = 'not_null' THEN column_name IN (SELECT column_name FROM cells)
    WHEN kind IN ('above', 'at_most') THEN column_name = 'amount' AND bound IS NOT NULL AND NOT isnan(bound)
    WHEN kind = 'one_of' THEN column_name IN ('transaction_id', 'account_id', 'transaction_type', 'data') AND allowed IS NOT NULL
    WHEN kind = 'unique' THEN column_name IN ('transaction_id', 'account_id', 'transaction_type', 'data')
    ELSE false END AS usable
  FROM quality_rules
),
allowed_values AS (SELECT DISTINCT rule_id, unnest(allowed) AS value FROM judged WHERE usable AND kind = 'one_of'),
failures AS (
  SELECT r.rule_id, c.transaction_id
  FROM judged r JOIN cells c ON r.column_name = c.column_name
  LEFT JOIN shared s ON r.kind = 'unique' AND c.column_name = s.column_name AND c.value = s.value
  LEFT JOIN allowed_values a ON r.kind = 'one_of' AND a.rule_id = r.rule_id AND a.value = c.value
  WHERE r.usable AND (
    c.value IS NULL
    OR r.kind = 'above' AND NOT (isfinite(c.number) AND c.number > r.bound)
    OR r.kind = 'at_most' AND NOT (isfinite(c.number) AND c.number <= r.bound)
    OR r.kind = 'one_of' AND a.value IS NULL
    OR r.kind = 'unique' AND s.value IS NOT NULL)
),
counted AS (SELECT rule_id, count(*) AS failed_rows, count(DISTINCT transaction_id) AS failed_ids FROM failures GROUP BY rule_id)
SELECT rule_id,
       CASE WHEN NOT usable THEN 'invalid' WHEN failed_rows > 0 THEN 'failed' ELSE 'passed' END AS status,
       CASE WHEN usable THEN coalesce(failed_rows, 0) END AS failed_rows,
       CASE WHEN usable THEN coalesce(failed_ids, 0) END AS failed_ids
FROM judged LEFT JOIN counted USING (rule_id)
