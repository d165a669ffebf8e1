WITH RECURSIVE inhabited AS MATERIALIZED (
    SELECT city_id, count(*) AS addresses FROM address_cities WHERE is_located GROUP BY city_id
), neighbours AS MATERIALIZED (
    SELECT city_id, other_id FROM short_legs WHERE tenths <= 150 AND other_id IN (SELECT city_id FROM inhabited)
), reached AS (
    SELECT city_id AS start_id, city_id FROM inhabited
    UNION
    SELECT start_id, other_id FROM reached JOIN neighbours USING (city_id) WHERE start_id < other_id
)
SELECT city_id, addresses, min(start_id) AS zone_id,
       count(*) OVER (PARTITION BY min(start_id)) AS zone_cities,
       (sum(addresses) OVER (PARTITION BY min(start_id)))::BIGINT AS zone_addresses
FROM reached
JOIN inhabited USING (city_id)
GROUP BY city_id, addresses
