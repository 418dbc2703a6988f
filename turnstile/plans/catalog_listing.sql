-- Active public plans per gym with their position by price, ties by id.
SELECT CAST(id AS BIGINT) AS plan_id, CAST(gym_id AS BIGINT) AS gym_id, name, price,
       CAST(row_number() OVER (PARTITION BY gym_id ORDER BY price ASC NULLS LAST, id ASC) AS INTEGER) AS position
FROM membership_types WHERE is_active AND is_public
