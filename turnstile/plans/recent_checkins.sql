-- Per gym, the 20 latest check-ins of the local day up to 2024-12-31 22:00 UTC.
WITH a AS (
  SELECT DISTINCT x.* FROM attendance x
  WHERE x.check_in_time <= TIMESTAMPTZ '2024-12-31 22:00:00+00'
),
t AS (
  SELECT a.*, coalesce(g.timezone, 'America/Guayaquil') AS tz FROM a LEFT JOIN gyms g ON g.id = a.gym_id
),
f AS (
  SELECT * FROM t
  WHERE CAST(timezone(tz, check_in_time) AS DATE) = CAST(timezone(tz, TIMESTAMPTZ '2024-12-31 22:00:00+00') AS DATE)
  QUALIFY row_number() OVER (PARTITION BY gym_id ORDER BY check_in_time DESC, id DESC) <= 20
)
SELECT CAST(f.gym_id AS BIGINT) AS gym_id, CAST(f.id AS BIGINT) AS attendance_id, CAST(f.user_id AS BIGINT) AS user_id,
       f.check_in_time, u.name, u.cedula, f.method
FROM f LEFT JOIN users u ON u.id = f.user_id
