-- Per member with a live term, check-in rows per week from the term's start to today.
WITH clock AS (
  SELECT id AS gym_id, coalesce(timezone, 'America/Guayaquil') AS tz,
         CAST(timezone(coalesce(timezone, 'America/Guayaquil'), TIMESTAMPTZ '2025-01-01 00:00:00+00') AS DATE) AS today
  FROM gyms
),
live AS (
  SELECT m.*, coalesce(c.today, CAST(timezone('America/Guayaquil', TIMESTAMPTZ '2025-01-01 00:00:00+00') AS DATE)) AS today
  FROM memberships m LEFT JOIN clock c ON c.gym_id = m.gym_id
  WHERE m.status = 'active'
),
pick AS (
  SELECT *, least(end_date, today) AS until FROM live WHERE end_date >= today
  QUALIFY row_number() OVER (PARTITION BY gym_id, user_id ORDER BY end_date DESC, id ASC) = 1
),
a AS (
  SELECT DISTINCT x.id, x.gym_id, x.user_id,
         CAST(timezone(coalesce(g.timezone, 'America/Guayaquil'), x.check_in_time) AS DATE) AS d
  FROM attendance x LEFT JOIN gyms g ON g.id = x.gym_id WHERE x.check_in_time IS NOT NULL
),
v AS (
  SELECT p.gym_id, p.user_id, count(a.id) AS visits
  FROM pick p LEFT JOIN a ON a.gym_id = p.gym_id AND a.user_id = p.user_id AND a.d BETWEEN p.start_date AND p.until
  GROUP BY p.gym_id, p.user_id
)
SELECT CAST(p.gym_id AS BIGINT) AS gym_id, CAST(p.user_id AS BIGINT) AS user_id, CAST(p.id AS BIGINT) AS membership_id,
       CAST(v.visits AS BIGINT) AS visits, CAST(greatest(p.until - p.start_date + 1, 1) AS INTEGER) AS days,
       CAST(v.visits * 7.0 / greatest(p.until - p.start_date + 1, 1) AS DOUBLE) AS visits_per_week
FROM pick p JOIN v ON v.gym_id = p.gym_id AND v.user_id = p.user_id
