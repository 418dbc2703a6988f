-- Every membership with its plan, latest payment of any status and the registrar.
WITH latest AS (
  SELECT * FROM payments WHERE membership_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY membership_id ORDER BY created_at DESC NULLS LAST, id DESC) = 1
)
SELECT CAST(m.id AS BIGINT) AS membership_id, CAST(m.gym_id AS BIGINT) AS gym_id,
       CAST(m.user_id AS BIGINT) AS user_id, t.name AS plan_name, m.start_date, m.end_date, m.status,
       CAST(p.id AS BIGINT) AS payment_id, p.amount, p.method, p.status AS payment_status,
       r.name AS registrar_name,
       (p.id IS NOT NULL AND p.registered_by IS NOT NULL) AS by_staff
FROM memberships m
LEFT JOIN membership_types t ON t.id = m.membership_type_id
LEFT JOIN latest p ON p.membership_id = m.id
LEFT JOIN users r ON r.id = p.registered_by
