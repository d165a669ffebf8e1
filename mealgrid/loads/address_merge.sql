SELECT address_id, customer_id, customer_city, customer_state, NULL::TIMESTAMP AS updated_at
FROM customer_address
WHERE address_id NOT IN (SELECT address_id FROM address_updates)
UNION
SELECT address_id, customer_id, customer_city, customer_state, updated_at
FROM address_updates u
WHERE NOT is_deleted AND NOT EXISTS (
    SELECT 1 FROM address_updates later
    WHERE later.address_id = u.address_id AND (later.updated_at, later.update_id) > (u.updated_at, u.update_id))
