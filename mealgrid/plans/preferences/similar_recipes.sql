WITH sized AS (SELECT recipe_id, tag, count(*) OVER (PARTITION BY recipe_id) AS n FROM carried_tags)
SELECT a.recipe_id AS recipe_id_a, b.recipe_id AS recipe_id_b, count(*)::INTEGER AS shared_tags,
       count(*) / (a.n + b.n - count(*)) AS jaccard
FROM sized a
JOIN sized b ON a.tag = b.tag AND a.recipe_id < b.recipe_id
GROUP BY a.recipe_id, b.recipe_id, a.n, b.n
HAVING 5 * count(*) >= 4 * (a.n + b.n - count(*))
