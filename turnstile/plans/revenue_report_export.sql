-- Month-to-date paid revenue per gym as four labelled rows.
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
concepts(concept) AS (VALUES ('Efectivo'), ('Tarjeta/Transferencia'), ('PayPhone'), ('TOTAL'))
SELECT CAST(g.id AS BIGINT) AS gym_id, k.concept,
       CAST(coalesce((SELECT sum(p.amount) FROM p WHERE p.gym_id = g.id AND (
           (k.concept = 'Efectivo' AND p.method = 'efectivo')
        OR (k.concept = 'Tarjeta/Transferencia' AND p.method IN ('tarjeta', 'transferencia'))
        OR (k.concept = 'PayPhone' AND p.method = 'payphone')
        OR k.concept = 'TOTAL')), 0) AS DECIMAL(20,2)) AS amount
FROM gyms g, concepts k
