SELECT customer_id, email,
       nullif((SELECT count(*) FROM customer_survey s WHERE s.customer_id = c.customer_id AND is_active), 0)
           AS food_pref_count
FROM customer_data c
