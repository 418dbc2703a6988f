-- Per gym, clients with active accounts against the platform user limit, with grace and status.
WITH clients AS (
  SELECT r.gym_id, count(DISTINCT r.user_id) AS n FROM user_gym_roles r JOIN users u ON u.id = r.user_id
  WHERE r.role = 'user' AND r.is_active AND u.is_active
    AND NOT EXISTS (SELECT 1 FROM user_gym_roles s WHERE s.gym_id = r.gym_id AND s.user_id = r.user_id
                    AND s.role IN ('admin', 'instructor', 'recepcionista') AND s.is_active)
  GROUP BY r.gym_id
),
j AS (
  SELECT g.id AS gym_id, CAST(coalesce(k.n, 0) AS BIGINT) AS cur, g.saas_max_users AS lim,
         CAST(g.saas_max_users AS BIGINT) * 11 // 10 AS hard
  FROM gyms g LEFT JOIN clients k ON k.gym_id = g.id
)
SELECT CAST(gym_id AS BIGINT) AS gym_id, cur AS current, lim AS max_users,
       CASE WHEN coalesce(lim, 0) = 0 THEN NULL ELSE CAST(hard AS INTEGER) END AS hard_limit,
       CASE WHEN coalesce(lim, 0) = 0 THEN NULL ELSE CAST(greatest(0, hard - cur) AS INTEGER) END AS grace_left,
       CASE WHEN coalesce(lim, 0) = 0 THEN NULL ELSE CAST((200 * cur + lim) // (2 * lim) AS INTEGER) END AS pct,
       CASE WHEN coalesce(lim, 0) = 0 THEN 'unlimited'
            WHEN cur >= hard THEN 'blocked'
            WHEN cur >= lim THEN 'over'
            WHEN 10 * cur >= 8 * lim THEN 'warning'
            ELSE 'ok' END AS status
FROM j
