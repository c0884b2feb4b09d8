-- One Bronze row per transaction id, smallest by the survivor order then the other columns, NULLs first.
SELECT transaction_id, account_id, amount, transaction_type, "timestamp", data, message_id, publish_time
FROM bronze_transactions
QUALIFY row_number() OVER (
    PARTITION BY transaction_id
    ORDER BY "timestamp" NULLS FIRST, amount NULLS FIRST, account_id NULLS FIRST,
             transaction_type NULLS FIRST, data NULLS FIRST, message_id NULLS FIRST,
             publish_time NULLS FIRST) = 1
