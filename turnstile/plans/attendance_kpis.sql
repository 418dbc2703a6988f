-- Per gym: check-ins, visitors, memberships and peak hour over local dates 2024-10-01..2024-12-31.
WITH a AS (
  SELECT DISTINCT x.id, x.gym_id, x.user_id, x.membership_id,
         timezone(coalesce(g.timezone, 'America/Guayaquil'), x.check_in_time) AS lt
  FROM attendance x LEFT JOIN gyms g ON g.id = x.gym_id
  WHERE x.check_in_time IS NOT NULL
),
f AS (SELECT * FROM a WHERE CAST(lt AS DATE) BETWEEN DATE '2024-10-01' AND DATE '2024-12-31'),
agg AS (
  SELECT gym_id, count(*) AS checkins, count(DISTINCT user_id) AS visitors, count(DISTINCT membership_id) AS memberships
  FROM f GROUP BY gym_id
),
hours AS (
  SELECT gym_id, hour(lt) AS h, count(*) AS n FROM f GROUP BY gym_id, hour(lt)
  QUALIFY row_number() OVER (PARTITION BY gym_id ORDER BY count(*) DESC, hour(lt) ASC) = 1
)
SELECT CAST(g.id AS BIGINT) AS gym_id, CAST(coalesce(a.checkins, 0) AS BIGINT) AS checkins,
       CAST(coalesce(a.visitors, 0) AS BIGINT) AS visitors, CAST(coalesce(a.memberships, 0) AS BIGINT) AS memberships,
       coalesce(CAST(h.h AS VARCHAR) || ':00', '--:--') AS peak_hour
FROM gyms g LEFT JOIN agg a ON a.gym_id = g.id LEFT JOIN hours h ON h.gym_id = g.id
