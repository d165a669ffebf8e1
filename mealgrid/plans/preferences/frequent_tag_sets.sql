WITH RECURSIVE tagged AS (
    SELECT count(DISTINCT recipe_id) AS n FROM carried_tags
), carried AS (
    SELECT recipe_id, [tag] AS tags FROM carried_tags
    UNION ALL
    SELECT recipe_id, list_append(tags, tag)
    FROM carried JOIN carried_tags USING (recipe_id), tagged
    WHERE tag > tags[-1]
    QUALIFY 200 * count(*) OVER (PARTITION BY tags, tag) >= greatest(n, 200 * 5)
)
SELECT tags, len(tags)::INTEGER AS size, count(*) AS recipes, count(*) / n AS support
FROM carried, tagged
WHERE len(tags) > 1
GROUP BY tags, n
