-- Per member and gym, the latest 30 notifications of that gym or of no gym.
WITH members AS (
  SELECT DISTINCT gym_id, user_id FROM user_gym_roles WHERE role = 'user' AND is_active AND gym_id IS NOT NULL
)
SELECT m.gym_id, m.user_id, n.id AS notification_id,
       CAST(row_number() OVER (PARTITION BY m.gym_id, m.user_id ORDER BY n.created_at DESC NULLS LAST, n.id DESC) AS INT) AS position,
       n.title, n.message, n.type, n.is_read, n.created_at
FROM members m JOIN notifications n ON n.user_id = m.user_id AND (n.gym_id IS NULL OR n.gym_id = m.gym_id)
QUALIFY position <= 30
