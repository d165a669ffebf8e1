SELECT customer_id, count(*) FILTER (kind = 'address') AS addresses_removed,
       count(*) FILTER (kind = 'answer') AS answers_removed, count(*) FILTER (kind = 'update') AS updates_blanked,
       count(*) FILTER (kind = 'event') AS events_unlinked
FROM (SELECT customer_id, 'address' AS kind FROM customer_address
      UNION ALL SELECT customer_id, 'answer' FROM customer_survey
      UNION ALL SELECT customer_id, 'update' FROM address_updates
      UNION ALL SELECT user_id, 'event' FROM website_activity)
ANTI JOIN customer_data USING (customer_id)
WHERE customer_id IS NOT NULL
GROUP BY customer_id
