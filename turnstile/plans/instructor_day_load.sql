-- Per coach: classes dated on the gym's today at 2024-12-31 15:00 UTC and their confirmed bookings.
WITH c AS (
  SELECT ci.id, ci.instructor_id FROM class_instances ci LEFT JOIN gyms g ON g.id = ci.gym_id
  WHERE ci.instructor_id IS NOT NULL
    AND ci.class_date = CAST(timezone(coalesce(g.timezone, 'America/Guayaquil'), TIMESTAMPTZ '2024-12-31 15:00:00+00') AS DATE)
)
SELECT CAST(c.instructor_id AS BIGINT) AS instructor_id, CAST(count(DISTINCT c.id) AS BIGINT) AS classes,
       CAST(count(b.id) AS BIGINT) AS confirmed_bookings
FROM c LEFT JOIN bookings b ON b.class_instance_id = c.id AND b.status = 'confirmed'
GROUP BY c.instructor_id
