-- Failure counts per data-quality rule over every Bronze row.
WITH r AS (
    SELECT transaction_id IS NOT NULL AS id_not_null,
           coalesce(isfinite(amount) AND amount > 0, false) AS amount_positive,
           account_id IS NOT NULL AND transaction_type IS NOT NULL AND "timestamp" IS NOT NULL AS required_fields
    FROM bronze_transactions
), c AS (
    SELECT count(*) AS checked_rows,
           count_if(NOT id_not_null) AS f1,
           count_if(NOT amount_positive) AS f2,
           count_if(NOT required_fields) AS f3
    FROM r
)
SELECT rule, CAST(checked_rows AS BIGINT) AS checked_rows, CAST(failed_rows AS BIGINT) AS failed_rows,
       CASE WHEN checked_rows > 0 THEN failed_rows / checked_rows END AS failed_share
FROM (
    SELECT 'id_not_null' AS rule, checked_rows, f1 AS failed_rows FROM c
    UNION ALL SELECT 'amount_positive', checked_rows, f2 FROM c
    UNION ALL SELECT 'required_fields', checked_rows, f3 FROM c
)
