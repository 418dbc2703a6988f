-- Per (gym, member), the share of attended-or-no-show bookings that were no-shows.
SELECT CAST(gym_id AS BIGINT) AS gym_id, CAST(user_id AS BIGINT) AS user_id, CAST(count(*) AS BIGINT) AS marked,
       CAST(count(*) FILTER (WHERE status = 'no_show') AS BIGINT) AS no_shows,
       CAST(count(*) FILTER (WHERE status = 'no_show') AS DOUBLE) / count(*) AS rate
FROM bookings WHERE status IN ('attended', 'no_show')
GROUP BY gym_id, user_id
