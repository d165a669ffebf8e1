SELECT address_id, customer_id, customer_city, customer_state
FROM customer_address
WHERE regexp_matches(lower(customer_city), CASE customer_state WHEN 'KY' THEN 'concord|georgetown|ashland'
                                                               WHEN 'CA' THEN 'oakland|pleasant hill'
                                                               WHEN 'TX' THEN 'arlington|brownsville' END)
