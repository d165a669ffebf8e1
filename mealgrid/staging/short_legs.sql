-- Tenths of a mile between any two cities at most 25 miles apart, which differ by less than half a degree of latitude.
SELECT a.city_id, b.city_id AS other_id,
       round(2 * 6371008.8 / 160.9 * asin(sqrt(sin(radians(b.lat - a.lat) / 2) ** 2
           + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ** 2)))::BIGINT AS tenths
FROM city_list a
JOIN city_list b ON b.lat BETWEEN a.lat - 0.5 AND a.lat + 0.5 AND a.city_id <> b.city_id
WHERE tenths <= 250
