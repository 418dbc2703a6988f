-- Paid revenue and payment count per gym, plan and local month of payment.
WITH p AS (
  SELECT p.gym_id, p.membership_type_id, p.amount,
         CAST(date_trunc('month', CAST(timezone(coalesce(g.timezone, 'America/Guayaquil'), p.created_at) AS DATE)) AS DATE) AS month_start
  FROM payments p LEFT JOIN gyms g ON g.id = p.gym_id
  WHERE p.status = 'pagado' AND p.created_at IS NOT NULL
)
SELECT CAST(p.gym_id AS BIGINT) AS gym_id, CAST(p.membership_type_id AS BIGINT) AS membership_type_id, t.name AS plan_name,
       p.month_start, CAST(sum(p.amount) AS DECIMAL(20,2)) AS total, CAST(count(*) AS BIGINT) AS payments
FROM p LEFT JOIN membership_types t ON t.id = p.membership_type_id
GROUP BY p.gym_id, p.membership_type_id, t.name, p.month_start
