-- Active memberships whose end date is before the tenant's today become expired.
SELECT CAST(m.id AS BIGINT) AS membership_id, CAST(m.gym_id AS BIGINT) AS gym_id, CAST(m.user_id AS BIGINT) AS user_id,
       m.end_date, m.status AS old_status, 'expired' AS new_status, TIMESTAMPTZ '2025-01-01 00:00:00+00' AS updated_at
FROM memberships m LEFT JOIN gyms g ON g.id = m.gym_id
WHERE m.status = 'active'
  AND m.end_date < CAST(timezone(coalesce(g.timezone, 'America/Guayaquil'), TIMESTAMPTZ '2025-01-01 00:00:00+00') AS DATE)
