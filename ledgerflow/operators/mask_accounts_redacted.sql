-- Account ids redacted to their shape: A-Z to X, a-z to x, 0-9 to n.
SELECT transaction_id, message_id,
       translate(account_id, 'ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789',
                 'XXXXXXXXXXXXXXXXXXXXXXXXXXxxxxxxxxxxxxxxxxxxxxxxxxxxnnnnnnnnnn') AS account_masked
FROM bronze_transactions
