WITH homes AS (
    SELECT customer_id, first(state_abbr ORDER BY address_id) AS state
    FROM address_cities WHERE city_id IS NOT NULL GROUP BY customer_id
)
SELECT event_date, state, count(*) AS events, count(*) FILTER (event_type = 'search') AS searches,
       count(*) FILTER (event_type = 'view_recipe') AS recipe_views, count(DISTINCT user_id) AS users
FROM event_fields
LEFT JOIN homes ON customer_id = user_id
WHERE event_date IS NOT NULL
GROUP BY event_date, state
