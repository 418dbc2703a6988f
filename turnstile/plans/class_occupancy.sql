-- Every class with session, coach, capacity and four booking counts.
WITH counts AS (
  SELECT class_instance_id,
         count(*) FILTER (WHERE status = 'confirmed') AS confirmed,
         count(*) FILTER (WHERE status IS DISTINCT FROM 'cancelled') AS not_cancelled,
         count(*) FILTER (WHERE status IN ('confirmed', 'attended')) AS confirmed_or_attended,
         count(*) FILTER (WHERE status = 'attended') AS attended
  FROM bookings GROUP BY class_instance_id
)
SELECT CAST(ci.id AS BIGINT) AS class_instance_id, CAST(ci.gym_id AS BIGINT) AS gym_id, ci.class_date, ci.start_time,
       s.name AS session_name, CAST(ci.instructor_id AS BIGINT) AS instructor_id, ci.max_capacity,
       CAST(coalesce(k.confirmed, 0) AS BIGINT) AS confirmed, CAST(coalesce(k.not_cancelled, 0) AS BIGINT) AS not_cancelled,
       CAST(coalesce(k.confirmed_or_attended, 0) AS BIGINT) AS confirmed_or_attended,
       CAST(coalesce(k.attended, 0) AS BIGINT) AS attended
FROM class_instances ci LEFT JOIN sessions s ON s.id = ci.session_id LEFT JOIN counts k ON k.class_instance_id = ci.id
