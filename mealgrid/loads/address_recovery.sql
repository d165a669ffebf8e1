SELECT address_id, customer_id, r.city_id, repair, supplier_id, tenths / 10 AS miles,
       NOT EXISTS (SELECT 1 FROM address_cities m WHERE m.customer_id = a.customer_id AND m.city_id IS NOT NULL)
           AS newly_reachable
FROM customer_address a
JOIN customer_data USING (customer_id)
JOIN place_repairs r ON r.customer_city = upper(trim(a.customer_city, ' '))
    AND r.customer_state = upper(trim(a.customer_state, ' ')) AND status = 'repaired'
LEFT JOIN supplier_distances d ON d.city_id = r.city_id AND closeness = 1 AND tenths IS NOT NULL
