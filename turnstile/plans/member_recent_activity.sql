-- Per (gym, member) the last 10 memberships, 5 bookings by class date and 10 payments.
WITH m AS (
  SELECT 'membership' AS kind, id, gym_id, user_id,
         row_number() OVER (PARTITION BY gym_id, user_id ORDER BY created_at DESC NULLS LAST, id DESC) AS rk
  FROM memberships
),
b AS (
  SELECT 'booking' AS kind, b.id, b.gym_id, b.user_id,
         row_number() OVER (PARTITION BY b.gym_id, b.user_id ORDER BY ci.class_date DESC NULLS LAST, ci.start_time DESC NULLS LAST, b.id DESC) AS rk
  FROM bookings b JOIN class_instances ci ON ci.id = b.class_instance_id
),
p AS (
  SELECT 'payment' AS kind, id, gym_id, user_id,
         row_number() OVER (PARTITION BY gym_id, user_id ORDER BY created_at DESC NULLS LAST, id DESC) AS rk
  FROM payments
)
SELECT kind, CAST(id AS BIGINT) AS item_id, CAST(gym_id AS BIGINT) AS gym_id, CAST(user_id AS BIGINT) AS user_id,
       CAST(rk AS INTEGER) AS rank
FROM (SELECT * FROM m WHERE rk <= 10 UNION ALL SELECT * FROM b WHERE rk <= 5 UNION ALL SELECT * FROM p WHERE rk <= 10)
