-- Current customers' addresses in the affected cities, once for each listing of the city.
SELECT a.*, d.first_name || ' ' || d.last_name AS customer_name, c.city_id
FROM customer_address a
JOIN customer_data d USING (customer_id)
JOIN us_cities c ON lower(trim(c.city_name, ' ')) = lower(trim(a.customer_city, ' '))
                AND lower(trim(c.state_abbr, ' ')) = lower(trim(a.customer_state, ' '))
WHERE regexp_matches(lower(c.city_name), CASE a.customer_state WHEN 'KY' THEN 'concord|georgetown|ashland'
                                                               WHEN 'CA' THEN 'oakland|pleasant hill'
                                                               WHEN 'TX' THEN 'arlington|brownsville' END)
