-- Per (person, gym): active roles ranked, the first one and whether there are several.
WITH r AS (
  SELECT DISTINCT user_id, gym_id, role,
         CASE role WHEN 'super_admin' THEN 0 WHEN 'admin' THEN 1 WHEN 'recepcionista' THEN 2
                   WHEN 'instructor' THEN 3 WHEN 'user' THEN 4 ELSE 5 END AS rk
  FROM user_gym_roles WHERE is_active
),
g AS (
  SELECT user_id, gym_id, list(role ORDER BY rk, role) AS roles FROM r GROUP BY user_id, gym_id
)
SELECT CAST(user_id AS BIGINT) AS user_id, CAST(gym_id AS BIGINT) AS gym_id, roles, roles[1] AS "primary",
       len(roles) > 1 AS multi_role
FROM g
