SELECT DISTINCT address_id, customer_id, customer_name, customer_city, customer_state,
       CASE WHEN customer_id IN (SELECT customer_id FROM customer_survey) THEN 'no_active_answer'
            ELSE 'no_survey' END AS reason
FROM affected_listings a
WHERE NOT EXISTS (SELECT 1 FROM customer_survey s WHERE s.customer_id = a.customer_id AND is_active)
