SELECT customer_id, tag, (SELECT min(recipe_name) FROM carried_tags r WHERE r.tag = c.tag) AS suggested_recipe
FROM customer_tags c
