-- Admin grants of every gym, revoked ones included, with the grant time.
SELECT CAST(r.gym_id AS BIGINT) AS gym_id, CAST(r.user_id AS BIGINT) AS user_id, u.name, u.email,
       coalesce(r.is_active, false) AS is_active, r.created_at AS granted_at
FROM user_gym_roles r LEFT JOIN users u ON u.id = r.user_id
WHERE r.role = 'admin'
