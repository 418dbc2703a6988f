-- Clients whose birthday falls in the Monday-to-Sunday week holding the tenant's today.
WITH clock AS (
  SELECT id AS gym_id,
         CAST(timezone(coalesce(timezone, 'America/Guayaquil'), TIMESTAMPTZ '2025-01-01 00:00:00+00') AS DATE) AS today
  FROM gyms
),
clients AS (
  SELECT DISTINCT r.gym_id, r.user_id FROM user_gym_roles r
  WHERE r.role = 'user' AND r.is_active
    AND NOT EXISTS (SELECT 1 FROM user_gym_roles s WHERE s.gym_id = r.gym_id AND s.user_id = r.user_id
                    AND s.role IN ('admin', 'instructor', 'recepcionista') AND s.is_active)
),
k AS (
  SELECT k.gym_id, k.user_id,
         coalesce(c.today, CAST(timezone('America/Guayaquil', TIMESTAMPTZ '2025-01-01 00:00:00+00') AS DATE)) AS today
  FROM clients k LEFT JOIN clock c ON c.gym_id = k.gym_id
),
week AS (
  SELECT k.*, CAST(k.today - CAST(isodow(k.today) - 1 AS INTEGER) + CAST(g.i AS INTEGER) AS DATE) AS d
  FROM k, range(7) g(i)
)
SELECT DISTINCT CAST(w.gym_id AS BIGINT) AS gym_id, CAST(w.user_id AS BIGINT) AS user_id, u.name,
       CAST(month(u.birth_date) AS INTEGER) AS month, CAST(day(u.birth_date) AS INTEGER) AS day
FROM week w JOIN users u ON u.id = w.user_id
WHERE u.birth_date IS NOT NULL AND month(u.birth_date) = month(w.d) AND day(u.birth_date) = day(w.d)
