-- Every element of every recipe's tag list, cleaned.
SELECT recipe_id, recipe_name, lower(trim(replace(unnest(tag_list), '"', ''), ' ')) AS tag FROM recipe
