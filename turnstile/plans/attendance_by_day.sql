-- Check-ins per gym and local date; repeated ids count once.
SELECT CAST(x.gym_id AS BIGINT) AS gym_id,
       CAST(timezone(coalesce(g.timezone, 'America/Guayaquil'), x.check_in_time) AS DATE) AS local_date,
       CAST(count(DISTINCT x.id) AS BIGINT) AS checkins
FROM attendance x LEFT JOIN gyms g ON g.id = x.gym_id
WHERE x.check_in_time IS NOT NULL
GROUP BY 1, 2
