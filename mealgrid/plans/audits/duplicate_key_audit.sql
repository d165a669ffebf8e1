WITH listed AS (
    SELECT city_id, upper(trim(city_name, ' ')) AS city, upper(trim(state_abbr, ' ')) AS state, geo_location.*
    FROM us_cities
)
SELECT a.city AS city_name, a.state AS state_abbr, count(DISTINCT a.city_id) AS listings,
       list_sort(list(DISTINCT a.city_id)) AS city_ids,
       round(max(2 * 6371008.8 / 1609 * asin(sqrt(sin(radians(b.lat - a.lat) / 2) ** 2
           + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ** 2))), 1) AS max_miles_apart
FROM listed a
JOIN listed b ON a.city IS NOT DISTINCT FROM b.city AND a.state IS NOT DISTINCT FROM b.state AND a.city_id <> b.city_id
GROUP BY 1, 2
