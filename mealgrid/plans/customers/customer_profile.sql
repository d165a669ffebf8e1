SELECT customer_id, email,
       (SELECT count(*) FROM customer_address a WHERE a.customer_id = c.customer_id) AS addresses,
       EXISTS (SELECT 1 FROM address_cities a WHERE a.customer_id = c.customer_id AND city_id IS NOT NULL) AS can_order,
       food_pref_count,
       (SELECT count(DISTINCT session_id) FROM website_activity WHERE user_id = customer_id) AS sessions,
       (SELECT count(DISTINCT recipe_id) FROM viewed_recipes WHERE user_id = customer_id) AS recipes_viewed,
       (SELECT max(event_timestamp) FROM website_activity WHERE user_id = customer_id) AS last_seen
FROM enrich_with_count c
