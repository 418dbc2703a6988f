-- Per member and gym: paid total, active or expired terms, and days covered by merged spells.
WITH m AS (
  SELECT *, max(end_date) OVER (PARTITION BY gym_id, user_id ORDER BY start_date, end_date, id
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
  FROM memberships WHERE status IN ('active', 'expired')
),
f AS (
  SELECT *, sum(CASE WHEN reach IS NULL OR start_date > reach + 1 THEN 1 ELSE 0 END)
              OVER (PARTITION BY gym_id, user_id ORDER BY start_date, end_date, id
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS spell_no
  FROM m
),
s AS (
  SELECT gym_id, user_id, spell_no, min(start_date) AS s0, max(end_date) AS s1, count(*) AS n
  FROM f GROUP BY gym_id, user_id, spell_no
),
k AS (
  SELECT gym_id, user_id, sum(n) AS terms, sum(s1 - s0 + 1) AS days, min(s0) AS first_start, max(s1) AS last_end
  FROM s GROUP BY gym_id, user_id
),
p AS (SELECT gym_id, user_id, sum(amount) AS paid FROM payments WHERE status = 'pagado' GROUP BY gym_id, user_id)
SELECT CAST(coalesce(k.gym_id, p.gym_id) AS BIGINT) AS gym_id, CAST(coalesce(k.user_id, p.user_id) AS BIGINT) AS user_id,
       CAST(coalesce(p.paid, 0) AS DECIMAL(20,2)) AS paid_total, CAST(coalesce(k.terms, 0) AS BIGINT) AS terms,
       CAST(coalesce(k.days, 0) AS BIGINT) AS days_covered, k.first_start, k.last_end
FROM k FULL OUTER JOIN p ON p.gym_id = k.gym_id AND p.user_id = k.user_id
