-- One reminder per active membership ending within three days of the tenant's today.
WITH m AS (
  SELECT m.*, CAST(timezone(coalesce(g.timezone, 'America/Guayaquil'), TIMESTAMPTZ '2025-01-01 00:00:00+00') AS DATE) AS today
  FROM memberships m LEFT JOIN gyms g ON g.id = m.gym_id
  WHERE m.status = 'active'
)
SELECT CAST(('0x' || substr(md5(concat_ws('|', CAST(m.id AS VARCHAR), CAST(m.end_date AS VARCHAR))), 1, 15)) AS BIGINT) AS notification_id,
       CAST(m.id AS BIGINT) AS membership_id, CAST(m.user_id AS BIGINT) AS user_id, CAST(m.gym_id AS BIGINT) AS gym_id,
       t.name AS plan_name, CAST(m.end_date - m.today AS INTEGER) AS days_left, 'membership' AS type,
       'Tu membresía está por vencer' AS title,
       printf('Tu plan %s vence en %d día(s).', coalesce(t.name, ''), CAST(m.end_date - m.today AS INTEGER)) AS message,
       false AS is_read, TIMESTAMPTZ '2025-01-01 00:00:00+00' AS created_at
FROM m LEFT JOIN membership_types t ON t.id = m.membership_type_id
WHERE m.end_date BETWEEN m.today AND m.today + 3
