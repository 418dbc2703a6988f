-- Platform-wide count and total of this UTC month's paid payments per method.
SELECT method, CAST(count(*) AS BIGINT) AS payment_count, CAST(sum(amount) AS DECIMAL(20,2)) AS total
FROM payments
WHERE status = 'pagado'
  AND created_at >= TIMESTAMPTZ '2024-12-01 00:00:00+00'
  AND created_at <= TIMESTAMPTZ '2024-12-31 23:00:00+00'
GROUP BY method
