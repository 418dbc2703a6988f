-- Memberships that are active and end within five days of the tenant's today.
WITH clock AS (
  SELECT id AS gym_id,
         CAST(timezone(coalesce(timezone, 'America/Guayaquil'), TIMESTAMPTZ '2025-01-01 00:00:00+00') AS DATE) AS today
  FROM gyms
),
m AS (
  SELECT m.*, coalesce(c.today, CAST(timezone('America/Guayaquil', TIMESTAMPTZ '2025-01-01 00:00:00+00') AS DATE)) AS today
  FROM memberships m LEFT JOIN clock c ON c.gym_id = m.gym_id
)
SELECT CAST(id AS BIGINT) AS membership_id, CAST(gym_id AS BIGINT) AS gym_id, CAST(user_id AS BIGINT) AS user_id,
       status, end_date
FROM m WHERE status = 'active' AND end_date BETWEEN today AND today + 5
