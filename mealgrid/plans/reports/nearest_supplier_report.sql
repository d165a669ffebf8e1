SELECT customer_id, first_name AS customer_first_name, last_name AS customer_last_name, email AS customer_email,
       supplier_id, supplier_name, tenths / 10 AS distance_to_supplier_miles
FROM address_cities a
JOIN customer_data USING (customer_id)
LEFT JOIN supplier_distances d ON d.city_id = a.city_id AND closeness = 1
WHERE a.city_id IS NOT NULL
