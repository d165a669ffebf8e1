-- Tenths of a mile from every city to every supplier, by the haversine formula; null without both points.
SELECT c.city_id, s.supplier_id, s.supplier_name, s.city_id AS site_id,
       round(2 * 6371008.8 / 160.9 * asin(sqrt(sin(radians(s.lat - c.lat) / 2) ** 2
           + cos(radians(c.lat)) * cos(radians(s.lat)) * sin(radians(s.lon - c.lon) / 2) ** 2)))::BIGINT AS tenths,
       row_number() OVER (PARTITION BY c.city_id ORDER BY tenths NULLS LAST, s.supplier_id)::INTEGER AS closeness
FROM city_list c
JOIN supplier_cities s ON true
