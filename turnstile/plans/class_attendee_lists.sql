-- Per class with a coach, its confirmed or attended students sorted by name then id.
WITH s AS (
  SELECT b.class_instance_id, u.id AS user_id, u.name, b.status
  FROM bookings b JOIN users u ON u.id = b.user_id
  WHERE b.status IN ('confirmed', 'attended')
),
l AS (
  SELECT class_instance_id,
         list({'user_id': CAST(user_id AS BIGINT), 'name': name, 'status': status} ORDER BY name, user_id, status) AS students
  FROM s GROUP BY class_instance_id
)
SELECT CAST(ci.id AS BIGINT) AS class_instance_id, CAST(ci.instructor_id AS BIGINT) AS instructor_id,
       coalesce(l.students, []) AS students
FROM class_instances ci LEFT JOIN l ON l.class_instance_id = ci.id
WHERE ci.instructor_id IS NOT NULL
