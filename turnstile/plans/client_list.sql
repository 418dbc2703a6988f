-- Per gym, active member-role holders who hold no active staff role there.
SELECT DISTINCT CAST(r.gym_id AS BIGINT) AS gym_id, CAST(r.user_id AS BIGINT) AS user_id
FROM user_gym_roles r
WHERE r.role = 'user' AND r.is_active
  AND NOT EXISTS (
    SELECT 1 FROM user_gym_roles s
    WHERE s.gym_id = r.gym_id AND s.user_id = r.user_id
      AND s.role IN ('admin', 'instructor', 'recepcionista') AND s.is_active)
