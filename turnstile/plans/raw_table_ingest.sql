-- Per raw table: all rows read, distinct good rows kept, bad rows quarantined counted with repeats.
SELECT table_name, CAST(rows_read AS BIGINT) AS rows_read, CAST(rows_kept AS BIGINT) AS rows_kept,
       CAST(rows_quarantined AS BIGINT) AS rows_quarantined
FROM (
  SELECT 'gyms' AS table_name,
    (SELECT count(*) FROM gyms) AS rows_read,
    (SELECT count(*) FROM (SELECT DISTINCT * FROM gyms) d
       WHERE NOT (id IS NULL OR slug IS NULL OR name IS NULL)
         AND d.id NOT IN (SELECT id FROM (SELECT DISTINCT * FROM gyms) x WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)) AS rows_kept,
    (SELECT count(*) FROM gyms r
       WHERE (id IS NULL OR slug IS NULL OR name IS NULL)
          OR r.id IN (SELECT id FROM (SELECT DISTINCT * FROM gyms) x WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)) AS rows_quarantined
  UNION ALL
  SELECT 'users' AS table_name,
    (SELECT count(*) FROM users) AS rows_read,
    (SELECT count(*) FROM (SELECT DISTINCT * FROM users) d
       WHERE NOT (id IS NULL OR cedula IS NULL OR name IS NULL)
         AND d.id NOT IN (SELECT id FROM (SELECT DISTINCT * FROM users) x WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)) AS rows_kept,
    (SELECT count(*) FROM users r
       WHERE (id IS NULL OR cedula IS NULL OR name IS NULL)
          OR r.id IN (SELECT id FROM (SELECT DISTINCT * FROM users) x WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)) AS rows_quarantined
  UNION ALL
  SELECT 'user_gym_roles' AS table_name,
    (SELECT count(*) FROM user_gym_roles) AS rows_read,
    (SELECT count(*) FROM (SELECT DISTINCT * FROM user_gym_roles) d
       WHERE NOT (id IS NULL OR user_id IS NULL OR role IS NULL)
         AND d.id NOT IN (SELECT id FROM (SELECT DISTINCT * FROM user_gym_roles) x WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)) AS rows_kept,
    (SELECT count(*) FROM user_gym_roles r
       WHERE (id IS NULL OR user_id IS NULL OR role IS NULL)
          OR r.id IN (SELECT id FROM (SELECT DISTINCT * FROM user_gym_roles) x WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)) AS rows_quarantined
  UNION ALL
  SELECT 'membership_types' AS table_name,
    (SELECT count(*) FROM membership_types) AS rows_read,
    (SELECT count(*) FROM (SELECT DISTINCT * FROM membership_types) d
       WHERE NOT (id IS NULL OR gym_id IS NULL OR name IS NULL OR duration_value IS NULL OR duration_unit IS NULL OR price IS NULL)
         AND d.id NOT IN (SELECT id FROM (SELECT DISTINCT * FROM membership_types) x WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)) AS rows_kept,
    (SELECT count(*) FROM membership_types r
       WHERE (id IS NULL OR gym_id IS NULL OR name IS NULL OR duration_value IS NULL OR duration_unit IS NULL OR price IS NULL)
          OR r.id IN (SELECT id FROM (SELECT DISTINCT * FROM membership_types) x WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)) AS rows_quarantined
  UNION ALL
  SELECT 'memberships' AS table_name,
    (SELECT count(*) FROM memberships) AS rows_read,
    (SELECT count(*) FROM (SELECT DISTINCT * FROM memberships) d
       WHERE NOT (id IS NULL OR user_id IS NULL OR gym_id IS NULL OR membership_type_id IS NULL OR start_date IS NULL OR end_date IS NULL)
         AND d.id NOT IN (SELECT id FROM (SELECT DISTINCT * FROM memberships) x WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)) AS rows_kept,
    (SELECT count(*) FROM memberships r
       WHERE (id IS NULL OR user_id IS NULL OR gym_id IS NULL OR membership_type_id IS NULL OR start_date IS NULL OR end_date IS NULL)
          OR r.id IN (SELECT id FROM (SELECT DISTINCT * FROM memberships) x WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)) AS rows_quarantined
  UNION ALL
  SELECT 'payments' AS table_name,
    (SELECT count(*) FROM payments) AS rows_read,
    (SELECT count(*) FROM (SELECT DISTINCT * FROM payments) d
       WHERE NOT (id IS NULL OR gym_id IS NULL OR user_id IS NULL OR amount IS NULL OR method IS NULL)
         AND d.id NOT IN (SELECT id FROM (SELECT DISTINCT * FROM payments) x WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)) AS rows_kept,
    (SELECT count(*) FROM payments r
       WHERE (id IS NULL OR gym_id IS NULL OR user_id IS NULL OR amount IS NULL OR method IS NULL)
          OR r.id IN (SELECT id FROM (SELECT DISTINCT * FROM payments) x WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)) AS rows_quarantined
  UNION ALL
  SELECT 'sessions' AS table_name,
    (SELECT count(*) FROM sessions) AS rows_read,
    (SELECT count(*) FROM (SELECT DISTINCT * FROM sessions) d
       WHERE NOT (id IS NULL OR gym_id IS NULL OR name IS NULL OR max_capacity IS NULL OR duration_minutes IS NULL)
         AND d.id NOT IN (SELECT id FROM (SELECT DISTINCT * FROM sessions) x WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)) AS rows_kept,
    (SELECT count(*) FROM sessions r
       WHERE (id IS NULL OR gym_id IS NULL OR name IS NULL OR max_capacity IS NULL OR duration_minutes IS NULL)
          OR r.id IN (SELECT id FROM (SELECT DISTINCT * FROM sessions) x WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)) AS rows_quarantined
  UNION ALL
  SELECT 'schedules' AS table_name,
    (SELECT count(*) FROM schedules) AS rows_read,
    (SELECT count(*) FROM (SELECT DISTINCT * FROM schedules) d
       WHERE NOT (id IS NULL OR gym_id IS NULL OR session_id IS NULL OR day_of_week IS NULL OR start_time IS NULL OR end_time IS NULL)
         AND d.id NOT IN (SELECT id FROM (SELECT DISTINCT * FROM schedules) x WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)) AS rows_kept,
    (SELECT count(*) FROM schedules r
       WHERE (id IS NULL OR gym_id IS NULL OR session_id IS NULL OR day_of_week IS NULL OR start_time IS NULL OR end_time IS NULL)
          OR r.id IN (SELECT id FROM (SELECT DISTINCT * FROM schedules) x WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)) AS rows_quarantined
  UNION ALL
  SELECT 'class_instances' AS table_name,
    (SELECT count(*) FROM class_instances) AS rows_read,
    (SELECT count(*) FROM (SELECT DISTINCT * FROM class_instances) d
       WHERE NOT (id IS NULL OR gym_id IS NULL OR schedule_id IS NULL OR session_id IS NULL OR class_date IS NULL OR start_time IS NULL OR end_time IS NULL OR max_capacity IS NULL)
         AND d.id NOT IN (SELECT id FROM (SELECT DISTINCT * FROM class_instances) x WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)) AS rows_kept,
    (SELECT count(*) FROM class_instances r
       WHERE (id IS NULL OR gym_id IS NULL OR schedule_id IS NULL OR session_id IS NULL OR class_date IS NULL OR start_time IS NULL OR end_time IS NULL OR max_capacity IS NULL)
          OR r.id IN (SELECT id FROM (SELECT DISTINCT * FROM class_instances) x WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)) AS rows_quarantined
  UNION ALL
  SELECT 'bookings' AS table_name,
    (SELECT count(*) FROM bookings) AS rows_read,
    (SELECT count(*) FROM (SELECT DISTINCT * FROM bookings) d
       WHERE NOT (id IS NULL OR gym_id IS NULL OR user_id IS NULL OR class_instance_id IS NULL)
         AND d.id NOT IN (SELECT id FROM (SELECT DISTINCT * FROM bookings) x WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)) AS rows_kept,
    (SELECT count(*) FROM bookings r
       WHERE (id IS NULL OR gym_id IS NULL OR user_id IS NULL OR class_instance_id IS NULL)
          OR r.id IN (SELECT id FROM (SELECT DISTINCT * FROM bookings) x WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)) AS rows_quarantined
  UNION ALL
  SELECT 'attendance' AS table_name,
    (SELECT count(*) FROM attendance) AS rows_read,
    (SELECT count(*) FROM (SELECT DISTINCT * FROM attendance) d
       WHERE NOT (id IS NULL OR gym_id IS NULL OR user_id IS NULL)
         AND d.id NOT IN (SELECT id FROM (SELECT DISTINCT * FROM attendance) x WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)) AS rows_kept,
    (SELECT count(*) FROM attendance r
       WHERE (id IS NULL OR gym_id IS NULL OR user_id IS NULL)
          OR r.id IN (SELECT id FROM (SELECT DISTINCT * FROM attendance) x WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)) AS rows_quarantined
  UNION ALL
  SELECT 'payment_intents' AS table_name,
    (SELECT count(*) FROM payment_intents) AS rows_read,
    (SELECT count(*) FROM (SELECT DISTINCT * FROM payment_intents) d
       WHERE NOT (id IS NULL OR client_transaction_id IS NULL OR user_id IS NULL OR gym_id IS NULL OR membership_type_id IS NULL OR amount IS NULL)
         AND d.id NOT IN (SELECT id FROM (SELECT DISTINCT * FROM payment_intents) x WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)) AS rows_kept,
    (SELECT count(*) FROM payment_intents r
       WHERE (id IS NULL OR client_transaction_id IS NULL OR user_id IS NULL OR gym_id IS NULL OR membership_type_id IS NULL OR amount IS NULL)
          OR r.id IN (SELECT id FROM (SELECT DISTINCT * FROM payment_intents) x WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)) AS rows_quarantined
)
