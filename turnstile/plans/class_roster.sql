-- Bookings that are not cancelled, with the person's name and birth date.
SELECT CAST(b.id AS BIGINT) AS booking_id, CAST(b.class_instance_id AS BIGINT) AS class_instance_id,
       CAST(b.user_id AS BIGINT) AS user_id, u.name, u.birth_date, b.status
FROM bookings b JOIN users u ON u.id = b.user_id
WHERE b.status IS DISTINCT FROM 'cancelled'
