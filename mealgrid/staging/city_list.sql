-- One listing per cleaned name and state: the one with the lowest id.
SELECT city_id, upper(trim(c.city_name, ' ')) AS city_name, upper(trim(c.state_name, ' ')) AS state_name,
       upper(trim(c.state_abbr, ' ')) AS state_abbr, geo_location.lat AS lat, geo_location.lon AS lon
FROM us_cities c
WHERE city_id IN (SELECT min(city_id) FROM us_cities GROUP BY upper(trim(city_name, ' ')), upper(trim(state_abbr, ' ')))
