WITH links AS (
    SELECT 'address_customer' AS link, customer_id::VARCHAR AS id,
           customer_id IN (SELECT customer_id FROM customer_data) AS is_known FROM customer_address
    UNION ALL SELECT 'survey_customer', customer_id, customer_id IN (SELECT customer_id FROM customer_data)
              FROM customer_survey
    UNION ALL SELECT 'activity_user', user_id, user_id IN (SELECT customer_id FROM customer_data) FROM website_activity
    UNION ALL SELECT 'survey_tag', tag_id, tag_id IN (SELECT tag_id FROM recipe_tags) FROM customer_survey
    UNION ALL SELECT 'activity_recipe', recipe_id, recipe_id IN (SELECT recipe_id FROM recipe) FROM event_fields
)
SELECT name AS link, count(link) AS total_rows, count(link) - count(id) AS null_rows,
       count(id) FILTER (NOT is_known) AS orphan_rows, count(DISTINCT id) FILTER (NOT is_known) AS orphan_keys
FROM unnest(['address_customer', 'survey_customer', 'activity_user', 'survey_tag', 'activity_recipe']) names(name)
LEFT JOIN links ON link = name
GROUP BY name
