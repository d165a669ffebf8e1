SELECT city_id, city_name, state_abbr, supplier_id, tenths / 10 AS distance_to_supplier_miles
FROM city_list
JOIN supplier_distances USING (city_id)
WHERE closeness = 1
