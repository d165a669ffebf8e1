WITH offered AS (SELECT lower(trim(tag_property, ' ')) AS tag FROM recipe_tags WHERE trim(tag_property, ' ') <> '')
SELECT *, customers / nullif(recipes, 0) AS customers_per_recipe
FROM (
    SELECT tag, tag IN (SELECT tag FROM offered) AS in_survey,
           (SELECT count(*) FROM customer_tags c WHERE c.tag = t.tag) AS customers,
           (SELECT count(*) FROM carried_tags r WHERE r.tag = t.tag) AS recipes
    FROM (SELECT tag FROM offered UNION SELECT tag FROM carried_tags) t
)
