WITH wishes AS (
    SELECT * FROM customer_tags QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY tag) <= 3
), best AS (
    SELECT customer_id, recipe_id, recipe_name, count(*) AS n
    FROM wishes JOIN carried_tags USING (tag)
    GROUP BY customer_id, recipe_id, recipe_name
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY n DESC, recipe_name NULLS LAST, recipe_id) = 1
)
SELECT customer_id, count(*)::INTEGER AS preferences, recipe_id, recipe_name, coalesce(n, 0)::INTEGER AS matched
FROM wishes
LEFT JOIN best USING (customer_id)
GROUP BY ALL
