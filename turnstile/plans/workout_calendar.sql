-- December 2024's published workouts of the day with their authors.
SELECT w.id AS wod_id, w.gym_id, w.wod_date, w.title, w.description, w.warmup, w.workout, w.cooldown, w.notes, w.difficulty,
       u.name AS created_by_name
FROM wods w LEFT JOIN users u ON u.id = w.created_by
WHERE w.wod_date BETWEEN DATE '2024-12-01' AND DATE '2024-12-31' AND w.is_pending IS DISTINCT FROM true
