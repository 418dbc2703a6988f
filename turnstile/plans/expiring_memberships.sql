-- Active memberships ending within seven days of the tenant's today, with contact details.
WITH clock AS (
  SELECT id AS gym_id,
         CAST(timezone(coalesce(timezone, 'America/Guayaquil'), TIMESTAMPTZ '2025-01-01 00:00:00+00') AS DATE) AS today
  FROM gyms
),
m AS (
  SELECT m.*, coalesce(c.today, CAST(timezone('America/Guayaquil', TIMESTAMPTZ '2025-01-01 00:00:00+00') AS DATE)) AS today
  FROM memberships m LEFT JOIN clock c ON c.gym_id = m.gym_id
  WHERE m.status = 'active'
)
SELECT CAST(m.id AS BIGINT) AS membership_id, CAST(m.gym_id AS BIGINT) AS gym_id,
       CAST(m.user_id AS BIGINT) AS user_id, m.end_date, CAST(m.end_date - m.today AS INTEGER) AS days_remaining,
       u.name, u.email, u.phone
FROM m JOIN users u ON u.id = m.user_id
WHERE m.end_date BETWEEN m.today AND m.today + 7
