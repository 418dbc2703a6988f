-- Per gym, paid revenue since the local start of the month, split by method.
WITH clock AS (
  SELECT id AS gym_id, coalesce(timezone, 'America/Guayaquil') AS tz,
         date_trunc('month', CAST(timezone(coalesce(timezone, 'America/Guayaquil'), TIMESTAMPTZ '2025-01-01 00:00:00+00') AS DATE)) AS month_start
  FROM gyms
),
p AS (
  SELECT p.gym_id, p.method, p.amount FROM payments p JOIN clock c ON c.gym_id = p.gym_id
  WHERE p.status = 'pagado' AND p.created_at <= TIMESTAMPTZ '2025-01-01 00:00:00+00'
    AND timezone(c.tz, p.created_at) >= c.month_start
),
agg AS (
  SELECT gym_id,
         sum(amount) FILTER (WHERE method = 'efectivo') AS efectivo,
         sum(amount) FILTER (WHERE method IN ('tarjeta', 'transferencia')) AS tarjeta_transfer,
         sum(amount) FILTER (WHERE method = 'payphone') AS payphone,
         sum(amount) AS total
  FROM p GROUP BY gym_id
)
SELECT CAST(g.id AS BIGINT) AS gym_id,
       CAST(coalesce(a.efectivo, 0) AS DECIMAL(20,2)) AS efectivo,
       CAST(coalesce(a.tarjeta_transfer, 0) AS DECIMAL(20,2)) AS tarjeta_transfer,
       CAST(coalesce(a.payphone, 0) AS DECIMAL(20,2)) AS payphone,
       CAST(coalesce(a.total, 0) AS DECIMAL(20,2)) AS total
FROM gyms g LEFT JOIN agg a ON a.gym_id = g.id
