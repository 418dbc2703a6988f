-- Per gym, this local month's paid total and exact half-up growth over the previous month.
WITH clock AS (
  SELECT id AS gym_id, coalesce(timezone, 'America/Guayaquil') AS tz,
         CAST(date_trunc('month', CAST(timezone(coalesce(timezone, 'America/Guayaquil'), TIMESTAMPTZ '2025-01-01 00:00:00+00') AS DATE)) AS DATE) AS month_start
  FROM gyms
),
p AS (
  SELECT c.gym_id, c.month_start, CAST(timezone(c.tz, p.created_at) AS DATE) AS d, p.amount
  FROM payments p JOIN clock c ON c.gym_id = p.gym_id
  WHERE p.status = 'pagado' AND p.created_at <= TIMESTAMPTZ '2025-01-01 00:00:00+00'
),
agg AS (
  SELECT gym_id,
         sum(amount) FILTER (WHERE d >= month_start) AS cur,
         sum(amount) FILTER (WHERE d >= CAST(month_start - INTERVAL 1 MONTH AS DATE) AND d < month_start) AS prev
  FROM p GROUP BY gym_id
),
j AS (
  SELECT c.gym_id, c.month_start, CAST(coalesce(a.cur, 0) AS DECIMAL(20,2)) AS cur,
         CAST(coalesce(a.prev, 0) AS DECIMAL(20,2)) AS prev
  FROM clock c LEFT JOIN agg a ON a.gym_id = c.gym_id
),
n AS (
  SELECT *, CAST((cur - prev) * 100 AS HUGEINT) * 10000 AS num, CAST(prev * 100 AS HUGEINT) AS den FROM j
)
SELECT CAST(gym_id AS BIGINT) AS gym_id, month_start, cur AS current_total, prev AS previous_total,
       CASE WHEN den = 0 THEN NULL
            ELSE CAST(CAST(sign(num) * sign(den) * ((2 * abs(num) + abs(den)) // (2 * abs(den))) AS DECIMAL(20,0)) * 0.01 AS DECIMAL(10,2))
       END AS growth_pct
FROM n
