SELECT customer_name, customer_city, customer_state,
       nullif((SELECT count(*) FROM customer_survey s WHERE s.customer_id = a.customer_id AND is_active), 0)
           AS food_pref_count,
       chicago_distance_miles, gary_distance_miles
FROM affected_listings a
JOIN anchor_distances USING (city_id)
