-- The distinct usable tags of each recipe.
SELECT DISTINCT * FROM recipe_tag_elements WHERE tag <> ''
