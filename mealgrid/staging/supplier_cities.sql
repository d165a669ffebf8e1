-- Every supplier with the city that it matches, if any.
SELECT s.*, c.*, c.lat + c.lon IS NOT NULL AS is_located
FROM supplier_info s
LEFT JOIN city_list c ON c.city_name = upper(trim(s.supplier_city, ' '))
    AND c.state_abbr = upper(trim(s.supplier_state, ' '))
