-- Per (gym, member) the active or expired term ending last, ties to the lowest id.
WITH clock AS (
  SELECT id AS gym_id,
         CAST(timezone(coalesce(timezone, 'America/Guayaquil'), TIMESTAMPTZ '2025-01-01 00:00:00+00') AS DATE) AS today
  FROM gyms
)
SELECT CAST(m.gym_id AS BIGINT) AS gym_id, CAST(m.user_id AS BIGINT) AS user_id,
       CAST(m.id AS BIGINT) AS membership_id, m.status, m.end_date,
       CAST(m.end_date - coalesce(c.today, CAST(timezone('America/Guayaquil', TIMESTAMPTZ '2025-01-01 00:00:00+00') AS DATE)) AS INTEGER) AS days_remaining,
       CAST(coalesce(m.recurring_failed_attempts, 0) AS INTEGER) AS failed_attempts
FROM memberships m LEFT JOIN clock c ON c.gym_id = m.gym_id
WHERE m.status IN ('active', 'expired')
QUALIFY row_number() OVER (PARTITION BY m.gym_id, m.user_id ORDER BY m.end_date DESC, m.id ASC) = 1
