-- Accounts that share an e-mail or phone, directly or through others.
WITH RECURSIVE contacts AS (
  SELECT id, 'e' || lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS contact FROM users
  WHERE regexp_replace(email, '^\s+|\s+$', '', 'g') <> ''
  UNION ALL
  SELECT id, 'p' || right(regexp_replace(phone, '[^0-9]', '', 'g'), 9) FROM users
  WHERE length(regexp_replace(phone, '[^0-9]', '', 'g')) >= 9
), links AS (
  SELECT DISTINCT x.id AS a, y.id AS b FROM contacts x JOIN contacts y ON y.contact = x.contact AND y.id <> x.id
), reach AS (
  SELECT a, b FROM links UNION SELECT r.a, l.b FROM reach r JOIN links l ON l.a = r.b
), groups AS (
  SELECT a AS user_id, least(a, min(b)) AS group_id FROM reach GROUP BY a
)
SELECT g.user_id, g.group_id, count(*) OVER w AS group_size,
       bool_or(coalesce(u.lost_recurring_discount, false)) OVER w AS lost_discount
FROM groups g JOIN users u ON u.id = g.user_id
WINDOW w AS (PARTITION BY g.group_id)
