-- Per gym and closed month: members at its start, joined, returned, lost, and members at its end.
WITH terms AS (
  SELECT m.gym_id, m.user_id, m.start_date, m.end_date,
         date_trunc('month', CAST(timezone(coalesce(g.timezone, 'America/Guayaquil'), TIMESTAMPTZ '2025-01-01 00:00:00+00') AS DATE)) AS this_month
  FROM memberships m LEFT JOIN gyms g ON g.id = m.gym_id
  WHERE m.status IN ('active', 'expired')
), months AS (
  SELECT gym_id, CAST(unnest(generate_series(date_trunc('month', min(start_date)), max(this_month) - INTERVAL 1 MONTH, INTERVAL 1 MONTH)) AS DATE) AS month
  FROM terms GROUP BY gym_id
), people AS (
  SELECT gym_id, user_id, min(start_date) AS first_start FROM terms GROUP BY ALL
), states AS (
  SELECT k.gym_id, k.month, p.first_start,
         bool_or(t.start_date < k.month AND t.end_date >= k.month - 1) AS was,
         bool_or(t.start_date <= last_day(k.month) AND t.end_date >= last_day(k.month)) AS stays
  FROM months k JOIN people p USING (gym_id) JOIN terms t ON t.gym_id = p.gym_id AND t.user_id = p.user_id
  GROUP BY k.gym_id, k.month, p.user_id, p.first_start
)
SELECT gym_id, month, count(*) FILTER (was) AS opening,
       count(*) FILTER (stays AND NOT was AND date_trunc('month', first_start) = month) AS joined,
       count(*) FILTER (stays AND NOT was AND date_trunc('month', first_start) <> month) AS returned,
       count(*) FILTER (was AND NOT stays) AS lost, count(*) FILTER (stays) AS closing
FROM states GROUP BY ALL
