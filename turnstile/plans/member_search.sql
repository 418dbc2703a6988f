-- Member-role holders whose name, cedula or e-mail contains 'ar', ignoring case.
SELECT DISTINCT CAST(r.gym_id AS BIGINT) AS gym_id, CAST(r.user_id AS BIGINT) AS user_id, u.name, u.cedula
FROM user_gym_roles r JOIN users u ON u.id = r.user_id
WHERE r.role = 'user' AND r.is_active
  AND (u.name ILIKE '%ar%' OR u.cedula ILIKE '%ar%' OR u.email ILIKE '%ar%')
