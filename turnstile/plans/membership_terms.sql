-- End dates recomputed from start and plan length; short months overflow into the next.
WITH m AS (
  SELECT m.id, m.start_date, m.end_date, t.duration_value AS n, t.duration_unit AS unit
  FROM memberships m JOIN membership_types t ON t.id = m.membership_type_id
),
c AS (
  SELECT *, CASE unit
      WHEN 'days' THEN start_date + n
      WHEN 'weeks' THEN start_date + 7 * n
      WHEN 'months' THEN CAST(date_trunc('month', start_date) + to_months(n) AS DATE) + CAST(day(start_date) - 1 AS INTEGER)
      WHEN 'years' THEN CAST(date_trunc('month', start_date) + to_months(12 * n) AS DATE) + CAST(day(start_date) - 1 AS INTEGER)
    END AS computed_end
  FROM m
)
SELECT CAST(id AS BIGINT) AS membership_id, start_date, CAST(computed_end AS DATE) AS computed_end,
       end_date AS stored_end, CAST(computed_end AS DATE) = end_date AS matches
FROM c
