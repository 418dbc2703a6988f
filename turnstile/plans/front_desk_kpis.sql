-- Per gym: clients, check-ins today, scheduled classes today and paid total today.
WITH clock AS (
  SELECT id AS gym_id, coalesce(timezone, 'America/Guayaquil') AS tz,
         CAST(timezone(coalesce(timezone, 'America/Guayaquil'), TIMESTAMPTZ '2025-01-01 00:00:00+00') AS DATE) AS today
  FROM gyms
),
clients AS (
  SELECT r.gym_id, count(DISTINCT r.user_id) AS n FROM user_gym_roles r
  WHERE r.role = 'user' AND r.is_active
    AND NOT EXISTS (SELECT 1 FROM user_gym_roles s WHERE s.gym_id = r.gym_id AND s.user_id = r.user_id
                    AND s.role IN ('admin', 'instructor', 'recepcionista') AND s.is_active)
  GROUP BY r.gym_id
),
checkins AS (
  SELECT a.gym_id, count(DISTINCT a.id) AS n FROM attendance a JOIN clock c ON c.gym_id = a.gym_id
  WHERE a.check_in_time <= TIMESTAMPTZ '2025-01-01 00:00:00+00'
    AND CAST(timezone(c.tz, a.check_in_time) AS DATE) = c.today
  GROUP BY a.gym_id
),
classes AS (
  SELECT ci.gym_id, count(*) AS n FROM class_instances ci LEFT JOIN clock c ON c.gym_id = ci.gym_id
  WHERE ci.status = 'scheduled'
    AND ci.class_date = coalesce(c.today, CAST(timezone('America/Guayaquil', TIMESTAMPTZ '2025-01-01 00:00:00+00') AS DATE))
  GROUP BY ci.gym_id
),
paid AS (
  SELECT p.gym_id, sum(p.amount) AS s FROM payments p JOIN clock c ON c.gym_id = p.gym_id
  WHERE p.status = 'pagado' AND p.created_at <= TIMESTAMPTZ '2025-01-01 00:00:00+00'
    AND CAST(timezone(c.tz, p.created_at) AS DATE) = c.today
  GROUP BY p.gym_id
)
SELECT CAST(g.id AS BIGINT) AS gym_id, CAST(coalesce(k.n, 0) AS BIGINT) AS clients,
       CAST(coalesce(a.n, 0) AS BIGINT) AS checkins_today, CAST(coalesce(ci.n, 0) AS BIGINT) AS classes_today,
       CAST(coalesce(p.s, 0) AS DECIMAL(20,2)) AS paid_today
FROM gyms g LEFT JOIN clients k ON k.gym_id = g.id LEFT JOIN checkins a ON a.gym_id = g.id
LEFT JOIN classes ci ON ci.gym_id = g.id LEFT JOIN paid p ON p.gym_id = g.id
