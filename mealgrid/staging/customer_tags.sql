-- The distinct usable tags of each customer's active answers.
SELECT DISTINCT customer_id, lower(trim(tag_property, ' ')) AS tag
FROM customer_survey
JOIN recipe_tags USING (tag_id)
WHERE is_active AND customer_id IS NOT NULL AND trim(tag_property, ' ') <> ''
