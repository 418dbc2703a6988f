-- Per coach and week before today: classes taught, seats offered and taken.
WITH taught AS (
  SELECT c.* FROM class_instances c LEFT JOIN gyms g ON g.id = c.gym_id
  WHERE c.instructor_id IS NOT NULL AND c.status IS DISTINCT FROM 'cancelled' AND c.class_date <
    CAST(timezone(coalesce(g.timezone, 'America/Guayaquil'), TIMESTAMPTZ '2025-01-01 00:00:00+00') AS DATE)
), per_class AS (
  SELECT t.*, (SELECT count(*) FROM bookings b WHERE b.class_instance_id = t.id AND b.status IN ('confirmed', 'attended')) AS taken
  FROM taught t
)
SELECT p.gym_id, p.instructor_id, CAST(date_trunc('week', p.class_date) AS DATE) AS week_start, i.name AS coach_name,
       count(*) AS classes, CAST(sum(p.max_capacity) AS BIGINT) AS seats_offered, CAST(sum(p.taken) AS BIGINT) AS seats_taken
FROM per_class p LEFT JOIN instructors i ON i.id = p.instructor_id
GROUP BY ALL
