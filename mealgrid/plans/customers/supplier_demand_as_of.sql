WITH views AS (
    SELECT DISTINCT user_id, event_id, event_timestamp FROM event_fields
    WHERE event_type = 'view_recipe' AND user_id IS NOT NULL AND event_timestamp IS NOT NULL
), located AS (
    SELECT h.*, d.supplier_id
    FROM address_history h
    JOIN city_list c ON c.city_name = upper(trim(h.customer_city, ' ')) AND c.state_abbr = upper(trim(h.customer_state, ' '))
    LEFT JOIN supplier_distances d ON d.city_id = c.city_id AND closeness = 1 AND tenths IS NOT NULL
    WHERE c.lat + c.lon IS NOT NULL
), credited AS (
    SELECT * FROM views
    LEFT JOIN located ON customer_id = user_id
        AND (valid_from IS NULL OR valid_from <= event_timestamp) AND (valid_to IS NULL OR event_timestamp < valid_to)
    QUALIFY row_number() OVER (PARTITION BY user_id, event_id, event_timestamp ORDER BY address_id) = 1
)
SELECT date_trunc('week', event_timestamp)::DATE AS week_start, supplier_id, count(*) AS recipe_views,
       count(DISTINCT user_id) AS users, count(valid_to) AS former_address_views
FROM credited
GROUP BY week_start, supplier_id
