SELECT address_id, customer_id, city_id,
       CASE WHEN is_located THEN lat END AS lat, CASE WHEN is_located THEN lon END AS lon,
       CASE WHEN is_located THEN 'located'
            WHEN city_id IS NOT NULL THEN 'no_point'
            WHEN coalesce(trim(customer_city, ' '), '') = '' OR coalesce(trim(customer_state, ' '), '') = ''
                THEN 'incomplete'
            ELSE 'unknown_place' END AS status
FROM address_cities
