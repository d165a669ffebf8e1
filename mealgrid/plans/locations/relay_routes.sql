WITH RECURSIVE routes AS (
    SELECT city_id, {'tenths': 0::BIGINT, 'legs': 0, 'supplier_id': supplier_id} AS route
    FROM supplier_cities WHERE is_located
    UNION ALL
    SELECT other_id, min({'tenths': route.tenths + l.tenths, 'legs': route.legs + 1, 'supplier_id': route.supplier_id})
    FROM routes JOIN short_legs l USING (city_id)
    WHERE route.legs < 8
    GROUP BY other_id
)
SELECT city_id, min(route).supplier_id AS supplier_id, min(route).tenths / 10 AS route_miles, min(route).legs AS legs
FROM routes
GROUP BY city_id
