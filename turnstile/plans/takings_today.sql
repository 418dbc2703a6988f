-- Per gym, sum and mean of paid payments on the tenant's today up to the export instant.
WITH clock AS (
  SELECT id AS gym_id, coalesce(timezone, 'America/Guayaquil') AS tz,
         CAST(timezone(coalesce(timezone, 'America/Guayaquil'), TIMESTAMPTZ '2025-01-01 00:00:00+00') AS DATE) AS today
  FROM gyms
),
agg AS (
  SELECT p.gym_id, sum(p.amount) AS total, sum(p.amount) AS s, count(*) AS n
  FROM payments p JOIN clock c ON c.gym_id = p.gym_id
  WHERE p.status = 'pagado' AND p.created_at <= TIMESTAMPTZ '2025-01-01 00:00:00+00'
    AND CAST(timezone(c.tz, p.created_at) AS DATE) = c.today
  GROUP BY p.gym_id
)
SELECT CAST(g.id AS BIGINT) AS gym_id, CAST(coalesce(a.total, 0) AS DECIMAL(20,2)) AS total_dia,
       CAST(coalesce(
         CAST(sign(a.s * 100) * ((2 * abs(CAST(a.s * 100 AS HUGEINT)) + a.n) // (2 * a.n)) AS DECIMAL(20,0)) * 0.01,
         0) AS DECIMAL(14,2)) AS promedio
FROM gyms g LEFT JOIN agg a ON a.gym_id = g.id
