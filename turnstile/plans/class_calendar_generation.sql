-- Classes for active slots of active gyms over the tenant's today and the next seven days, not yet present.
WITH g AS (
  SELECT id AS gym_id, CAST(timezone(coalesce(timezone, 'America/Guayaquil'), TIMESTAMPTZ '2025-01-01 00:00:00+00') AS DATE) AS today
  FROM gyms WHERE is_active
),
d AS (
  SELECT s.*, CAST(g.today + CAST(k.i AS INTEGER) AS DATE) AS class_date
  FROM schedules s JOIN g ON g.gym_id = s.gym_id, range(8) k(i)
  WHERE s.is_active
)
SELECT CAST(('0x' || substr(md5(concat_ws('|', CAST(d.id AS VARCHAR), CAST(d.class_date AS VARCHAR))), 1, 15)) AS BIGINT) AS class_id,
       CAST(d.gym_id AS BIGINT) AS gym_id, CAST(d.id AS BIGINT) AS schedule_id, CAST(d.session_id AS BIGINT) AS session_id,
       CAST(d.instructor_id AS BIGINT) AS instructor_id, d.class_date, d.start_time, d.end_time, x.max_capacity,
       'scheduled' AS status, TIMESTAMPTZ '2025-01-01 00:00:00+00' AS created_at
FROM d JOIN sessions x ON x.id = d.session_id
WHERE dayofweek(d.class_date) = d.day_of_week
  AND NOT EXISTS (SELECT 1 FROM class_instances ci WHERE ci.schedule_id = d.id AND ci.class_date = d.class_date)
