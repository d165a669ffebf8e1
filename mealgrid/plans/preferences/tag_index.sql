SELECT recipe_id, recipe_name, tag AS recipe_tag,
       (tag IS NOT NULL AND recipe_name = min(recipe_name) OVER (PARTITION BY tag)) IS TRUE AS is_suggested
FROM recipe_tag_elements
