-- Every address with the city that it matches, if any.
SELECT a.*, c.*, c.lat + c.lon IS NOT NULL AS is_located
FROM customer_address a
LEFT JOIN city_list c ON c.city_name = upper(trim(a.customer_city, ' '))
    AND c.state_abbr = upper(trim(a.customer_state, ' '))
