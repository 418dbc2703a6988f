-- Platform-wide paid total per UTC date over the 30 days up to the export instant.
SELECT CAST(timezone('UTC', created_at) AS DATE) AS date, CAST(sum(amount) AS DECIMAL(20,2)) AS total
FROM payments
WHERE status = 'pagado' AND created_at > TIMESTAMPTZ '2025-01-01 00:00:00+00' - INTERVAL 30 DAY
  AND created_at <= TIMESTAMPTZ '2025-01-01 00:00:00+00'
GROUP BY 1
