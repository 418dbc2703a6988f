-- Paid payments created on UTC dates 2024-10-01..2024-12-31 with client, plan and registrar names.
SELECT CAST(p.id AS BIGINT) AS payment_id, CAST(p.gym_id AS BIGINT) AS gym_id, p.created_at, p.amount,
       p.method, p.status, u.name AS client_name, t.name AS plan_name, r.name AS registrar_name
FROM payments p
JOIN users u ON u.id = p.user_id
LEFT JOIN membership_types t ON t.id = p.membership_type_id
LEFT JOIN users r ON r.id = p.registered_by
WHERE p.created_at >= TIMESTAMPTZ '2024-10-01 00:00:00+00' AND p.created_at < TIMESTAMPTZ '2025-01-01 00:00:00+00'
  AND p.status = 'pagado'
