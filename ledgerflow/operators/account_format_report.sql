-- Account id values not of the form ACC-1000 to ACC-9999.
SELECT account_id, CAST(count(*) AS BIGINT) AS "rows", CAST(count(DISTINCT transaction_id) AS BIGINT) AS ids
FROM bronze_transactions
WHERE account_id IS NULL OR NOT regexp_full_match(account_id, 'ACC-[1-9][0-9]{3}')
GROUP BY account_id
