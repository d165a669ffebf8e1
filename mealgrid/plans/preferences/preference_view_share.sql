WITH viewings AS MATERIALIZED (
    SELECT DISTINCT user_id, recipe_id FROM viewed_recipes JOIN recipe USING (recipe_id) WHERE user_id IS NOT NULL
)
SELECT fan.tag, count(*) AS fan_viewings, count(r.tag) AS matching_viewings, count(r.tag) / count(*) AS fan_share,
       (SELECT count(*) FROM viewings JOIN carried_tags c USING (recipe_id) WHERE c.tag = fan.tag)
           / (SELECT count(*) FROM viewings) AS overall_share
FROM viewings v
JOIN customer_tags fan ON fan.customer_id = v.user_id
LEFT JOIN carried_tags r ON r.recipe_id = v.recipe_id AND r.tag = fan.tag
GROUP BY fan.tag
