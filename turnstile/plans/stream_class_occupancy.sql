-- Confirmed seats of every class with a booking.
SELECT c.id AS class_instance_id, c.gym_id, c.class_date, c.start_time, c.max_capacity,
       count(*) FILTER (b.status = 'confirmed') AS confirmed
FROM class_instances c JOIN bookings b ON b.class_instance_id = c.id
GROUP BY ALL
