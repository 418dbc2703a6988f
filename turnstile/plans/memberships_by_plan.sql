-- Memberships with status active per gym and plan name.
SELECT CAST(m.gym_id AS BIGINT) AS gym_id, t.name AS plan_name, CAST(count(*) AS BIGINT) AS active_count
FROM memberships m JOIN membership_types t ON t.id = m.membership_type_id
WHERE m.status = 'active'
GROUP BY m.gym_id, t.name
