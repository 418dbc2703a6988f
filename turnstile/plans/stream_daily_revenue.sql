-- Paid total per gym and local date of payment over the whole payments table.
SELECT CAST(p.gym_id AS BIGINT) AS gym_id,
       CAST(timezone(coalesce(g.timezone, 'America/Guayaquil'), p.created_at) AS DATE) AS local_date,
       CAST(sum(p.amount) AS DECIMAL(20,2)) AS total
FROM (SELECT DISTINCT * FROM payments) p LEFT JOIN gyms g ON g.id = p.gym_id
WHERE p.status = 'pagado' AND p.created_at IS NOT NULL
GROUP BY 1, 2
