-- Active weekly slots with their session's name, capacity and duration.
SELECT CAST(s.id AS BIGINT) AS schedule_id, CAST(s.gym_id AS BIGINT) AS gym_id, s.day_of_week, s.start_time, s.end_time,
       x.name AS session_name, x.max_capacity, x.duration_minutes, CAST(s.instructor_id AS BIGINT) AS instructor_id
FROM schedules s JOIN sessions x ON x.id = s.session_id
WHERE s.is_active
