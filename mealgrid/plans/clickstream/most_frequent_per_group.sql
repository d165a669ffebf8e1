SELECT user_id, recipe_id, count(*) AS total_views, (sum(count(*)) OVER (PARTITION BY user_id))::BIGINT AS recipe_events
FROM event_fields
WHERE user_id IS NOT NULL AND recipe_id IS NOT NULL
GROUP BY user_id, recipe_id
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, recipe_id) = 1
