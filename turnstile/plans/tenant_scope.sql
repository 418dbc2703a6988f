-- Gyms that are active and not suspended (a NULL platform status passes).
SELECT CAST(id AS BIGINT) AS gym_id, slug, timezone
FROM gyms WHERE is_active AND saas_status IS DISTINCT FROM 'suspended'
