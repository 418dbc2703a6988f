-- Payments and bookings taken at the front desk, with the names of actor, client and class.
WITH log AS (
  SELECT CASE WHEN p.membership_id IS NULL THEN 'Pago registrado' ELSE 'Membresía creada' END AS action, p.id AS record_id,
         p.gym_id, p.created_at, p.registered_by AS receptionist_id, p.user_id, NULL AS class_instance_id
  FROM payments p
  WHERE EXISTS (SELECT 1 FROM user_gym_roles r
                WHERE r.role = 'recepcionista' AND r.gym_id = p.gym_id AND r.user_id = p.registered_by)
  UNION ALL
  SELECT 'Reserva creada', id, gym_id, created_at, booked_by, user_id, class_instance_id
  FROM bookings WHERE booked_by_role = 'recepcionista' AND booked_by IS NOT NULL
)
SELECT l.action, l.record_id, l.gym_id, l.created_at, l.receptionist_id, r.name AS receptionist_name, u.name AS client_name,
       u.cedula AS client_cedula, c.class_date, s.name AS class_name
FROM log l JOIN users r ON r.id = l.receptionist_id
LEFT JOIN users u ON u.id = l.user_id
LEFT JOIN class_instances c ON c.id = l.class_instance_id
LEFT JOIN sessions s ON s.id = c.session_id
