-- Active auto-renew memberships due for a gateway charge on the tenant's today.
WITH m AS (
  SELECT m.*, CAST(timezone(coalesce(g.timezone, 'America/Guayaquil'), TIMESTAMPTZ '2025-01-01 00:00:00+00') AS DATE) AS today
  FROM memberships m LEFT JOIN gyms g ON g.id = m.gym_id
)
SELECT CAST(m.id AS BIGINT) AS membership_id, CAST(m.gym_id AS BIGINT) AS gym_id, CAST(m.user_id AS BIGINT) AS user_id,
       m.end_date, CAST(coalesce(m.recurring_failed_attempts, 0) AS INTEGER) AS failed_attempts
FROM m
WHERE m.status = 'active' AND m.auto_renew AND m.end_date BETWEEN m.today - 3 AND m.today
  AND coalesce(m.recurring_failed_attempts, 0) < 3
  AND (m.last_charge_attempt IS NULL OR m.last_charge_attempt <> m.today)
  AND EXISTS (SELECT 1 FROM users u WHERE u.id = m.user_id AND u.payphone_token IS NOT NULL AND u.payphone_consent_signed)
  AND EXISTS (SELECT 1 FROM gyms g WHERE g.id = m.gym_id AND g.payphone_enabled AND g.payphone_token IS NOT NULL
              AND g.payphone_coding_password IS NOT NULL)
