-- The view events that name a recipe.
SELECT * FROM event_fields WHERE event_type = 'view_recipe' AND recipe_id IS NOT NULL
