WITH scoped AS (
    SELECT is_total, CASE WHEN NOT is_total THEN upper(trim(customer_state, ' ')) END AS state, city_id,
           CASE WHEN city_id IS NULL THEN nullif(upper(trim(customer_city, ' ')), '') END AS unmatched,
           count(unmatched) OVER (PARTITION BY is_total, state, unmatched) AS n
    FROM address_cities, unnest([false, true]) scopes(is_total)
)
SELECT is_total, state, count(*) AS addresses, count(city_id) AS matched, count(city_id) / count(*) AS match_rate,
       first(unmatched ORDER BY n DESC, unmatched) AS top_unmatched_city
FROM scoped
GROUP BY is_total, state
