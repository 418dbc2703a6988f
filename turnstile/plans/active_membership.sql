-- Per (gym, member) the live membership ending last, ties to the lowest id.
WITH clock AS (
  SELECT id AS gym_id,
         CAST(timezone(coalesce(timezone, 'America/Guayaquil'), TIMESTAMPTZ '2025-01-01 00:00:00+00') AS DATE) AS today
  FROM gyms
),
live AS (
  SELECT m.*, coalesce(c.today, CAST(timezone('America/Guayaquil', TIMESTAMPTZ '2025-01-01 00:00:00+00') AS DATE)) AS today
  FROM memberships m LEFT JOIN clock c ON c.gym_id = m.gym_id
  WHERE m.status = 'active'
),
picked AS (
  SELECT * FROM live WHERE end_date >= today
  QUALIFY row_number() OVER (PARTITION BY gym_id, user_id ORDER BY end_date DESC, id ASC) = 1
)
SELECT CAST(p.gym_id AS BIGINT) AS gym_id, CAST(p.user_id AS BIGINT) AS user_id,
       CAST(p.id AS BIGINT) AS membership_id, t.name AS plan_name, p.start_date, p.end_date,
       p.auto_renew, CAST(p.end_date - p.today AS INTEGER) AS days_remaining
FROM picked p LEFT JOIN membership_types t ON t.id = p.membership_type_id
