-- Message ids delivered more than once or sharing a payload text with another message id.
WITH per_message AS (
    SELECT message_id, CAST(count(*) AS BIGINT) AS deliveries, max(delivery_attempt) AS max_attempt
    FROM bank_messages
    GROUP BY message_id
), bodies AS (
    SELECT DISTINCT message_id, payload FROM bank_messages
), shared AS (
    SELECT a.message_id, CAST(count(DISTINCT b.message_id) AS BIGINT) AS other_ids
    FROM bodies a JOIN bodies b ON a.payload = b.payload AND a.message_id <> b.message_id
    GROUP BY a.message_id
)
SELECT p.message_id, p.deliveries, p.max_attempt, coalesce(s.other_ids, 0) AS other_ids
FROM per_message p LEFT JOIN shared s USING (message_id)
WHERE p.deliveries > 1 OR coalesce(s.other_ids, 0) > 0
