-- Whole miles from every listing of the city list to every listing of a hub.
SELECT c.city_id, h.city_name AS hub,
       round(2 * 6371008.8 / 1609 * asin(sqrt(sin(radians(h.geo_location.lat - c.geo_location.lat) / 2) ** 2
           + cos(radians(c.geo_location.lat)) * cos(radians(h.geo_location.lat))
           * sin(radians(h.geo_location.lon - c.geo_location.lon) / 2) ** 2)))::BIGINT AS miles
FROM us_cities c
JOIN us_cities h ON (h.city_name = 'CHICAGO' AND h.state_abbr = 'IL') OR (h.city_name = 'GARY' AND h.state_abbr = 'IN')
