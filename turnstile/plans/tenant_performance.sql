-- Every gym's member-role holders, live memberships, 30-day check-ins and UTC month revenue, each on its own table.
SELECT CAST(g.id AS BIGINT) AS gym_id,
       CAST((SELECT count(DISTINCT r.user_id) FROM user_gym_roles r WHERE r.gym_id = g.id AND r.role = 'user') AS BIGINT) AS members,
       CAST((SELECT count(*) FROM memberships m
             WHERE m.gym_id = g.id AND m.status = 'active' AND m.end_date >= DATE '2024-12-31') AS BIGINT) AS live_memberships,
       CAST((SELECT count(DISTINCT a.id) FROM attendance a WHERE a.gym_id = g.id
             AND a.check_in_time > TIMESTAMPTZ '2024-12-31 23:00:00+00' - INTERVAL 30 DAY
             AND a.check_in_time <= TIMESTAMPTZ '2024-12-31 23:00:00+00') AS BIGINT) AS checkins_30d,
       CAST(coalesce((SELECT sum(p.amount) FROM payments p WHERE p.gym_id = g.id AND p.status = 'pagado'
             AND p.created_at >= TIMESTAMPTZ '2024-12-01 00:00:00+00'
             AND p.created_at <= TIMESTAMPTZ '2024-12-31 23:00:00+00'), 0) AS DECIMAL(20,2)) AS month_revenue
FROM gyms g
