-- Check-ins per gym, local weekday (Sunday = 0) and local hour.
WITH a AS (
  SELECT x.id, x.gym_id, timezone(coalesce(g.timezone, 'America/Guayaquil'), x.check_in_time) AS lt
  FROM attendance x LEFT JOIN gyms g ON g.id = x.gym_id
  WHERE x.check_in_time IS NOT NULL
)
SELECT CAST(gym_id AS BIGINT) AS gym_id, CAST(dayofweek(lt) AS INTEGER) AS weekday, CAST(hour(lt) AS INTEGER) AS hour,
       CAST(count(DISTINCT id) AS BIGINT) AS checkins
FROM a GROUP BY 1, 2, 3
