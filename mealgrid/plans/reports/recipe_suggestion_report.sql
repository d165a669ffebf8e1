WITH liked AS (
    SELECT customer_id, list_sort(list(lower(trim(tag_property, ' '))), 'ASC', 'NULLS LAST') AS tags
    FROM customer_survey LEFT JOIN recipe_tags USING (tag_id)
    WHERE is_active
    GROUP BY customer_id
)
SELECT customer_id, email AS customer_email, first_name AS customer_first_name,
       tags[1] AS customer_food_preference_1, tags[2] AS customer_food_preference_2,
       tags[3] AS customer_food_preference_3,
       (SELECT min(recipe_name) FROM recipe_tag_elements WHERE tag = tags[1]) AS suggested_recipe
FROM address_cities
JOIN customer_data USING (customer_id)
JOIN liked USING (customer_id)
WHERE city_id IS NOT NULL
