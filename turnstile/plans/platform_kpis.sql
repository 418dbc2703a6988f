-- One platform row at 2024-12-31 23:00 UTC: active gyms, member-role holders, live memberships, month revenue.
SELECT
  CAST((SELECT count(*) FROM gyms WHERE is_active) AS BIGINT) AS active_gyms,
  CAST((SELECT count(DISTINCT user_id) FROM user_gym_roles WHERE role = 'user' AND is_active) AS BIGINT) AS members,
  CAST((SELECT count(*) FROM memberships WHERE status = 'active' AND end_date >= DATE '2024-12-31') AS BIGINT) AS live_memberships,
  CAST(coalesce((SELECT sum(amount) FROM payments WHERE status = 'pagado'
                 AND created_at >= TIMESTAMPTZ '2024-12-01 00:00:00+00'
                 AND created_at <= TIMESTAMPTZ '2024-12-31 23:00:00+00'), 0) AS DECIMAL(20,2)) AS month_revenue
