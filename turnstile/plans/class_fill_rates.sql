-- Per weekly slot, seats taken by confirmed or attended bookings over seats offered in the last 90 local days.
WITH c AS (
  SELECT ci.* FROM class_instances ci LEFT JOIN gyms g ON g.id = ci.gym_id
  WHERE ci.status IS DISTINCT FROM 'cancelled'
    AND ci.class_date >= CAST(timezone(coalesce(g.timezone, 'America/Guayaquil'), TIMESTAMPTZ '2025-01-01 00:00:00+00') AS DATE) - 90
    AND ci.class_date < CAST(timezone(coalesce(g.timezone, 'America/Guayaquil'), TIMESTAMPTZ '2025-01-01 00:00:00+00') AS DATE)
),
k AS (
  SELECT c.schedule_id, c.gym_id, c.max_capacity,
         (SELECT count(*) FROM bookings b WHERE b.class_instance_id = c.id AND b.status IN ('confirmed', 'attended')) AS taken
  FROM c
)
SELECT CAST(schedule_id AS BIGINT) AS schedule_id, CAST(gym_id AS BIGINT) AS gym_id, CAST(count(*) AS BIGINT) AS classes,
       CAST(sum(max_capacity) AS BIGINT) AS seats_offered, CAST(sum(taken) AS BIGINT) AS seats_taken,
       CAST(sum(taken) AS DOUBLE) / sum(max_capacity) AS fill_rate
FROM k GROUP BY schedule_id, gym_id
