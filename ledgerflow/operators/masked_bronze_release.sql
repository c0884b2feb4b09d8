-- Bronze with account ids redacted in their column and inside the message text.
WITH numbered AS (SELECT *, row_number() OVER () AS n FROM bronze_transactions),
pieces AS (
  SELECT n, string_split_regex(data, '[Aa][Cc][Cc]-[0-9]+') AS between,
         regexp_extract_all(data, '[Aa][Cc][Cc]-[0-9]+') AS ids
  FROM numbered
)
SELECT transaction_id,
       translate(account_id, 'ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789',
                 repeat('X', 26) || repeat('x', 26) || repeat('n', 10)) AS account_id,
       amount, transaction_type, timestamp,
       CASE WHEN len(ids) > 0 THEN array_to_string(list_transform(range(1, len(between) + 1), lambda i:
         between[i] || coalesce(translate(ids[i], 'ACac0123456789', 'XXxxnnnnnnnnnn'), '')), '') ELSE data END AS data,
       message_id, publish_time
FROM numbered JOIN pieces USING (n)
