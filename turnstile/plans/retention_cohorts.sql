-- Per gym and first-term month, members holding a term on the first day of each of the next 0..12 months.
WITH m AS (SELECT * FROM memberships WHERE status IN ('active', 'expired') AND start_date IS NOT NULL),
c AS (
  SELECT gym_id, user_id, CAST(date_trunc('month', min(start_date)) AS DATE) AS cohort_month
  FROM m GROUP BY gym_id, user_id
),
g AS (
  SELECT c.*, CAST(k.k AS INTEGER) AS k, CAST(c.cohort_month + to_months(CAST(k.k AS INTEGER)) AS DATE) AS anchor
  FROM c, range(13) k(k)
),
r AS (
  SELECT g.gym_id, g.cohort_month, g.k,
         count(*) AS cohort_size,
         count(*) FILTER (WHERE EXISTS (SELECT 1 FROM m WHERE m.gym_id = g.gym_id AND m.user_id = g.user_id
                                        AND m.start_date <= g.anchor AND g.anchor <= m.end_date)) AS retained
  FROM g GROUP BY g.gym_id, g.cohort_month, g.k
)
SELECT CAST(gym_id AS BIGINT) AS gym_id, cohort_month, k, CAST(cohort_size AS BIGINT) AS cohort_size,
       CAST(retained AS BIGINT) AS retained
FROM r
