-- Bookings of known classes with an attended flag and a cancelled, upcoming or past bucket.
SELECT CAST(b.id AS BIGINT) AS booking_id, CAST(b.user_id AS BIGINT) AS user_id,
       CAST(b.class_instance_id AS BIGINT) AS class_instance_id, ci.class_date,
       coalesce(b.status = 'attended', false) AS attended,
       CASE WHEN b.status = 'cancelled' THEN 'cancelled'
            WHEN b.status = 'confirmed' AND ci.class_date >= CAST(timezone(coalesce(g.timezone, 'America/Guayaquil'), TIMESTAMPTZ '2025-01-01 00:00:00+00') AS DATE) THEN 'upcoming'
            ELSE 'past' END AS bucket
FROM bookings b JOIN class_instances ci ON ci.id = b.class_instance_id
LEFT JOIN gyms g ON g.id = b.gym_id
