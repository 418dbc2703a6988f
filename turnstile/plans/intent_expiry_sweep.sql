-- Pending gateway intents created more than 15 minutes before the export instant.
SELECT CAST(id AS BIGINT) AS intent_id, client_transaction_id, created_at, 'expired' AS new_status,
       TIMESTAMPTZ '2025-01-01 00:00:00+00' AS updated_at
FROM payment_intents
WHERE status = 'pending' AND created_at < TIMESTAMPTZ '2025-01-01 00:00:00+00' - INTERVAL 15 MINUTE
