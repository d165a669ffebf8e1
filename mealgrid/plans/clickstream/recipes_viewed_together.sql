WITH seen AS (SELECT DISTINCT session_id, recipe_id FROM viewed_recipes)
SELECT a.recipe_id,
       row_number() OVER (PARTITION BY a.recipe_id ORDER BY count(*) DESC, b.recipe_id)::INTEGER AS pair_rank,
       b.recipe_id AS other_recipe_id, count(*) AS sessions
FROM seen a
JOIN seen b ON a.session_id = b.session_id AND a.recipe_id <> b.recipe_id
GROUP BY a.recipe_id, b.recipe_id
QUALIFY pair_rank <= 5
