-- Consecutive or overlapping active/expired terms per member and gym merged into spells.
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
)
SELECT CAST(gym_id AS BIGINT) AS gym_id, CAST(user_id AS BIGINT) AS user_id, CAST(spell_no AS INTEGER) AS spell_no,
       min(start_date) AS spell_start, max(end_date) AS spell_end, CAST(count(*) AS BIGINT) AS terms
FROM f GROUP BY gym_id, user_id, spell_no
