WITH matched AS (
    SELECT customer_id FROM address_cities JOIN customer_data USING (customer_id) WHERE city_id IS NOT NULL
)
SELECT 'cities' AS stage, count(*) AS row_count FROM us_cities
UNION ALL SELECT 'distinct_cities', count(*) FROM city_list
UNION ALL SELECT 'customers', count(*) FROM customer_data
UNION ALL SELECT 'addresses', count(*) FROM customer_address
UNION ALL SELECT 'matched_addresses', count(*) FROM matched
UNION ALL SELECT 'matched_customers', count(DISTINCT customer_id) FROM matched
UNION ALL SELECT 'suppliers', count(*) FROM supplier_info
UNION ALL SELECT 'matched_suppliers', count(city_id) FROM supplier_cities
