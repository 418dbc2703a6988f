-- Paid total per gym and local date for the current local month.
WITH clock AS (
  SELECT id AS gym_id, coalesce(timezone, 'America/Guayaquil') AS tz,
         date_trunc('month', CAST(timezone(coalesce(timezone, 'America/Guayaquil'), TIMESTAMPTZ '2025-01-01 00:00:00+00') AS DATE)) AS month_start
  FROM gyms
)
SELECT CAST(p.gym_id AS BIGINT) AS gym_id, CAST(timezone(c.tz, p.created_at) AS DATE) AS local_date,
       CAST(sum(p.amount) AS DECIMAL(20,2)) AS total
FROM payments p JOIN clock c ON c.gym_id = p.gym_id
WHERE p.status = 'pagado' AND p.created_at <= TIMESTAMPTZ '2025-01-01 00:00:00+00'
  AND timezone(c.tz, p.created_at) >= c.month_start
GROUP BY 1, 2
