WITH versions AS (
    SELECT address_id, customer_id, customer_city, customer_state, NULL::TIMESTAMP AS valid_from FROM customer_address
    UNION
    SELECT address_id, customer_id, customer_city, customer_state, updated_at FROM address_updates
    QUALIFY update_id = max(update_id) OVER (PARTITION BY address_id, updated_at) AND NOT is_deleted
)
SELECT *, (SELECT min(updated_at) FROM address_updates u
           WHERE u.address_id = v.address_id AND (valid_from IS NULL OR updated_at > valid_from)) AS valid_to
FROM versions v
