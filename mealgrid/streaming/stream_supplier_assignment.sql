SELECT address_id, customer_id, supplier_id, tenths / 10 AS miles
FROM address_merge a
LEFT JOIN city_list c ON c.city_name = upper(trim(a.customer_city, ' '))
    AND c.state_abbr = upper(trim(a.customer_state, ' '))
LEFT JOIN supplier_distances d ON d.city_id = c.city_id AND closeness = 1 AND tenths IS NOT NULL
