-- Per gym and month: billed, earned day by day over the term, and still owed, computed on each month's last day.
WITH paid AS (
  SELECT p.gym_id, p.amount, m.start_date, m.end_date - m.start_date + 1 AS days,
         CAST(timezone(coalesce(g.timezone, 'America/Guayaquil'), p.created_at) AS DATE) AS paid_on,
         CAST(timezone(coalesce(g.timezone, 'America/Guayaquil'), TIMESTAMPTZ '2025-01-01 00:00:00+00') AS DATE) AS today
  FROM payments p LEFT JOIN gyms g ON g.id = p.gym_id
  LEFT JOIN memberships m ON m.id = p.membership_id AND m.end_date >= m.start_date
  WHERE p.status = 'pagado' AND p.created_at <= TIMESTAMPTZ '2025-01-01 00:00:00+00'
), months AS (
  SELECT gym_id, CAST(unnest(generate_series(date_trunc('month', min(paid_on)), date_trunc('month', max(today)), INTERVAL 1 MONTH)) AS DATE) AS month,
         max(today) AS today
  FROM paid GROUP BY gym_id
), totals AS (
  SELECT k.gym_id, k.month, sum(p.amount) AS billed,
         sum(CASE WHEN p.days IS NULL THEN p.amount
                  ELSE round(CAST(p.amount AS DECIMAL(18,2)) * 100 * greatest(0, least(p.days, least(last_day(k.month), k.today) - p.start_date + 1)) / p.days) / 100
             END) AS earned
  FROM months k JOIN paid p ON p.gym_id = k.gym_id AND p.paid_on <= least(last_day(k.month), k.today)
  GROUP BY ALL
)
SELECT gym_id, month, CAST(billed - lag(billed, 1, 0) OVER w AS DECIMAL(20,2)) AS billed,
       CAST(round(earned - lag(earned, 1, 0) OVER w, 2) AS DECIMAL(20,2)) AS earned,
       CAST(round(billed - earned, 2) AS DECIMAL(20,2)) AS deferred
FROM totals WINDOW w AS (PARTITION BY gym_id ORDER BY month)
