-- Each member's next five confirmed bookings dated on or after the gym's today.
WITH b AS (
  SELECT b.id, b.gym_id, b.user_id, ci.class_date, ci.start_time, ci.session_id, ci.instructor_id
  FROM bookings b JOIN class_instances ci ON ci.id = b.class_instance_id
  LEFT JOIN gyms g ON g.id = b.gym_id
  WHERE b.status = 'confirmed'
    AND ci.class_date >= CAST(timezone(coalesce(g.timezone, 'America/Guayaquil'), TIMESTAMPTZ '2025-01-01 00:00:00+00') AS DATE)
  QUALIFY row_number() OVER (PARTITION BY b.gym_id, b.user_id ORDER BY ci.class_date, ci.start_time, b.id) <= 5
)
SELECT CAST(b.id AS BIGINT) AS booking_id, CAST(b.gym_id AS BIGINT) AS gym_id, CAST(b.user_id AS BIGINT) AS user_id,
       b.class_date, b.start_time, s.name AS session_name, CAST(b.instructor_id AS BIGINT) AS instructor_id
FROM b LEFT JOIN sessions s ON s.id = b.session_id
