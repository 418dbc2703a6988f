-- Memberships created per UTC date in the 30 days up to the export instant.
SELECT CAST(timezone('UTC', created_at) AS DATE) AS created_date, CAST(count(*) AS BIGINT) AS new_memberships
FROM memberships
WHERE created_at > TIMESTAMPTZ '2025-01-01 00:00:00+00' - INTERVAL 30 DAY
  AND created_at <= TIMESTAMPTZ '2025-01-01 00:00:00+00'
GROUP BY 1
