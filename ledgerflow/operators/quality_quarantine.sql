-- Bronze rows failing at least one quality rule, with the failed rules in rule order.
WITH r AS (
    SELECT *, list_filter([
        CASE WHEN transaction_id IS NULL THEN 'id_not_null' END,
        CASE WHEN NOT coalesce(isfinite(amount) AND amount > 0, false) THEN 'amount_positive' END,
        CASE WHEN account_id IS NULL OR transaction_type IS NULL OR "timestamp" IS NULL THEN 'required_fields' END
    ], lambda x: x IS NOT NULL) AS failed_rules
    FROM bronze_transactions
)
SELECT transaction_id, account_id, amount, transaction_type, "timestamp", data, message_id, publish_time, failed_rules
FROM r
WHERE len(failed_rules) > 0
