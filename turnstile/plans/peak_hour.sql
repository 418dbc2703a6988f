-- Per gym, the local hour with most check-ins over 2024-10-01..2024-12-31; ties to the lowest hour.
WITH a AS (
  SELECT DISTINCT x.id, x.gym_id, timezone(coalesce(g.timezone, 'America/Guayaquil'), x.check_in_time) AS lt
  FROM attendance x LEFT JOIN gyms g ON g.id = x.gym_id
  WHERE x.check_in_time IS NOT NULL
),
hours AS (
  SELECT gym_id, hour(lt) AS h FROM a
  WHERE CAST(lt AS DATE) BETWEEN DATE '2024-10-01' AND DATE '2024-12-31'
  GROUP BY gym_id, hour(lt)
  QUALIFY row_number() OVER (PARTITION BY gym_id ORDER BY count(*) DESC, hour(lt) ASC) = 1
)
SELECT CAST(g.id AS BIGINT) AS gym_id, coalesce(CAST(h.h AS VARCHAR) || ':00', '--:--') AS peak
FROM gyms g LEFT JOIN hours h ON h.gym_id = g.id
