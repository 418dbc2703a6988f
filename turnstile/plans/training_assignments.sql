-- Routines given by a coach to a student of the coach's gym.
SELECT a.id AS assignment_id, a.instructor_id, a.gym_id, a.plan_name, a.user_id, u.name AS student_name, u.cedula,
       a.assigned_at, a.expires_at
FROM training_plan_assignments a
JOIN instructors i ON i.id = a.instructor_id AND i.gym_id = a.gym_id
JOIN users u ON u.id = a.user_id
