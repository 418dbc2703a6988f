-- Each gym's workout of a day as it stands after the accepted submissions.
WITH sent AS (
  SELECT w.* FROM wods w JOIN gyms g ON g.id = w.gym_id AND g.is_active
  WHERE w.is_pending AND w.wod_date IS NOT NULL AND (
    EXISTS (SELECT 1 FROM users u WHERE u.id = w.created_by AND u.is_super_admin)
    OR EXISTS (SELECT 1 FROM user_gym_roles r
               WHERE r.user_id = w.created_by AND r.gym_id = w.gym_id AND r.role = 'admin' AND r.is_active)
    OR EXISTS (SELECT 1 FROM instructors i
               WHERE i.user_id = w.created_by AND i.gym_id = w.gym_id AND i.is_head_coach AND i.is_active))
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY gym_id, wod_date ORDER BY created_at DESC NULLS LAST, id DESC) AS from_last,
         first_value(created_by) OVER (PARTITION BY gym_id, wod_date ORDER BY created_at NULLS FIRST, id) AS first_sender
  FROM sent
), before AS (
  SELECT * FROM wods WHERE is_pending IS DISTINCT FROM true
  QUALIFY row_number() OVER (PARTITION BY gym_id, wod_date ORDER BY id) = 1
)
SELECT s.gym_id, s.wod_date, s.title, s.description, s.warmup, s.workout, s.cooldown, s.notes,
       coalesce(nullif(s.difficulty, ''), 'rx') AS difficulty,
       CASE WHEN b.id IS NULL THEN s.first_sender ELSE b.created_by END AS created_by, b.id IS NULL AS is_new,
       s.created_at AS updated_at
FROM ranked s LEFT JOIN before b ON b.gym_id = s.gym_id AND b.wod_date = s.wod_date
WHERE s.from_last = 1
