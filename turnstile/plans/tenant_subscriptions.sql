-- Active gyms with platform plan fields, client count and days to the next payment.
WITH clients AS (
  SELECT r.gym_id, count(DISTINCT r.user_id) AS n FROM user_gym_roles r
  WHERE r.role = 'user' AND r.is_active
    AND NOT EXISTS (SELECT 1 FROM user_gym_roles s WHERE s.gym_id = r.gym_id AND s.user_id = r.user_id
                    AND s.role IN ('admin', 'instructor', 'recepcionista') AND s.is_active)
  GROUP BY r.gym_id
)
SELECT CAST(g.id AS BIGINT) AS gym_id, CAST(g.saas_plan_id AS BIGINT) AS saas_plan_id, g.saas_price,
       g.saas_max_users, g.saas_status, CAST(coalesce(k.n, 0) AS BIGINT) AS clients,
       CAST(g.saas_next_payment - DATE '2025-01-01' AS INTEGER) AS days_to_payment
FROM gyms g LEFT JOIN clients k ON k.gym_id = g.id
WHERE g.is_active
