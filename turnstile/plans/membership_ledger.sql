-- Every membership with its plan, price and member name; unknown plans or users drop.
SELECT CAST(m.id AS BIGINT) AS membership_id, CAST(m.gym_id AS BIGINT) AS gym_id,
       CAST(m.user_id AS BIGINT) AS user_id, u.name AS member_name, t.name AS plan_name, t.price,
       m.start_date, m.end_date, m.status
FROM memberships m JOIN membership_types t ON t.id = m.membership_type_id JOIN users u ON u.id = m.user_id
