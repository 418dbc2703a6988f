-- Non-staff members' newest membership among the expired ones, with its latest paid payment.
WITH clock AS (
  SELECT id AS gym_id,
         CAST(timezone(coalesce(timezone, 'America/Guayaquil'), TIMESTAMPTZ '2025-01-01 00:00:00+00') AS DATE) AS today
  FROM gyms
),
m AS (
  SELECT m.*, coalesce(c.today, CAST(timezone('America/Guayaquil', TIMESTAMPTZ '2025-01-01 00:00:00+00') AS DATE)) AS today
  FROM memberships m LEFT JOIN clock c ON c.gym_id = m.gym_id
),
filtered AS (
  SELECT * FROM m
  WHERE (status = 'expired' OR (status = 'active' AND end_date < today))
    AND NOT EXISTS (SELECT 1 FROM user_gym_roles s WHERE s.gym_id = m.gym_id AND s.user_id = m.user_id
                    AND s.role IN ('admin', 'instructor', 'recepcionista') AND s.is_active)
  QUALIFY row_number() OVER (PARTITION BY gym_id, user_id ORDER BY created_at DESC NULLS LAST, id ASC) = 1
),
paid AS (
  SELECT * FROM payments WHERE status = 'pagado' AND membership_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY membership_id ORDER BY created_at DESC NULLS LAST, id DESC) = 1
)
SELECT CAST(f.gym_id AS BIGINT) AS gym_id, CAST(f.user_id AS BIGINT) AS user_id,
       CAST(f.id AS BIGINT) AS membership_id, f.end_date, f.status, CAST(p.id AS BIGINT) AS payment_id,
       (p.id IS NOT NULL AND p.registered_by IS NOT NULL) AS by_staff
FROM filtered f LEFT JOIN paid p ON p.membership_id = f.id
