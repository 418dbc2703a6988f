-- Every gym with distinct active member-role holders and memberships live on the UTC date.
SELECT CAST(g.id AS BIGINT) AS gym_id, g.slug,
       CAST((SELECT count(DISTINCT r.user_id) FROM user_gym_roles r
             WHERE r.gym_id = g.id AND r.role = 'user' AND r.is_active) AS BIGINT) AS members,
       CAST((SELECT count(*) FROM memberships m
             WHERE m.gym_id = g.id AND m.status = 'active' AND m.end_date >= DATE '2025-01-01') AS BIGINT) AS live_memberships
FROM gyms g
