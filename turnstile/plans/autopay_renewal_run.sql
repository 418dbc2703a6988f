-- One list-price charge request per renewal candidate, with gateway phone and name parts.
WITH m AS (
  SELECT m.*, CAST(timezone(coalesce(g.timezone, 'America/Guayaquil'), TIMESTAMPTZ '2025-01-01 00:00:00+00') AS DATE) AS today
  FROM memberships m LEFT JOIN gyms g ON g.id = m.gym_id
),
c AS (
  SELECT m.* FROM m
  WHERE m.status = 'active' AND m.auto_renew AND m.end_date BETWEEN m.today - 3 AND m.today
    AND coalesce(m.recurring_failed_attempts, 0) < 3
    AND (m.last_charge_attempt IS NULL OR m.last_charge_attempt <> m.today)
    AND EXISTS (SELECT 1 FROM users u WHERE u.id = m.user_id AND u.payphone_token IS NOT NULL AND u.payphone_consent_signed)
    AND EXISTS (SELECT 1 FROM gyms g WHERE g.id = m.gym_id AND g.payphone_enabled AND g.payphone_token IS NOT NULL
                AND g.payphone_coding_password IS NOT NULL)
),
j AS (
  SELECT c.id, c.user_id, c.gym_id, c.membership_type_id, c.today, t.price, u.phone, u.email,
         regexp_replace(u.name, '^\s+|\s+$', '', 'g') AS nm
  FROM c JOIN membership_types t ON t.id = c.membership_type_id JOIN users u ON u.id = c.user_id
)
SELECT CAST(id AS BIGINT) AS membership_id, CAST(user_id AS BIGINT) AS user_id, CAST(gym_id AS BIGINT) AS gym_id,
       CAST(membership_type_id AS BIGINT) AS membership_type_id, CAST(price * 100 AS BIGINT) AS amount_cents,
       CASE WHEN phone IS NULL THEN NULL
            ELSE '+593' || regexp_replace(regexp_replace(phone, '[^0-9]', '', 'g'), '^0', '') END AS phone,
       CASE WHEN strpos(nm, ' ') = 0 THEN nm ELSE substr(nm, 1, strpos(nm, ' ') - 1) END AS first_name,
       CASE WHEN strpos(nm, ' ') = 0 THEN nm ELSE substr(nm, strpos(nm, ' ') + 1) END AS last_name,
       email, 'renewal-' || CAST(id AS VARCHAR) || '-' || strftime(today, '%Y%m%d') AS reference
FROM j
