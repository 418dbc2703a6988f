-- Active front-desk staff with their member-role and live-membership flags.
WITH clock AS (
  SELECT id AS gym_id,
         CAST(timezone(coalesce(timezone, 'America/Guayaquil'), TIMESTAMPTZ '2025-01-01 00:00:00+00') AS DATE) AS today
  FROM gyms
),
k AS (SELECT DISTINCT gym_id, user_id FROM user_gym_roles WHERE role = 'recepcionista' AND is_active)
SELECT CAST(k.gym_id AS BIGINT) AS gym_id, CAST(k.user_id AS BIGINT) AS user_id, u.name,
       EXISTS (SELECT 1 FROM user_gym_roles r WHERE r.gym_id = k.gym_id AND r.user_id = k.user_id
               AND r.role = 'user' AND r.is_active) AS has_user_role,
       EXISTS (SELECT 1 FROM memberships m LEFT JOIN clock c ON c.gym_id = m.gym_id
               WHERE m.gym_id = k.gym_id AND m.user_id = k.user_id AND m.status = 'active'
                 AND m.end_date >= coalesce(c.today, CAST(timezone('America/Guayaquil', TIMESTAMPTZ '2025-01-01 00:00:00+00') AS DATE))) AS has_active_membership
FROM k LEFT JOIN users u ON u.id = k.user_id
