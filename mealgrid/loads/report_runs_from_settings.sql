WITH hub_miles AS (
    SELECT c.city_id, h.city_name AS hub,
           round(2 * 6371008.8 / 1609 * asin(sqrt(sin(radians(h.geo_location.lat - c.geo_location.lat) / 2) ** 2
               + cos(radians(c.geo_location.lat)) * cos(radians(h.geo_location.lat))
               * sin(radians(h.geo_location.lon - c.geo_location.lon) / 2) ** 2))) AS miles
    FROM us_cities c
    JOIN us_cities h ON h.city_name || '/' || h.state_abbr IN ('OAKLAND/CA', 'BROWNSVILLE/TX', 'ASHLAND/KY')
), regional AS (
    SELECT list_sum([o.miles, b.miles, k.miles]) AS miles
    FROM customer_address a
    JOIN customer_data USING (customer_id)
    JOIN us_cities c ON lower(trim(c.city_name, ' ')) = lower(trim(a.customer_city, ' '))
                    AND lower(trim(c.state_abbr, ' ')) = lower(trim(a.customer_state, ' '))
    JOIN hub_miles o ON o.city_id = c.city_id AND o.hub = 'OAKLAND'
    JOIN hub_miles b ON b.city_id = c.city_id AND b.hub = 'BROWNSVILLE'
    JOIN hub_miles k ON k.city_id = c.city_id AND k.hub = 'ASHLAND'
    WHERE regexp_matches(lower(c.city_name),
        CASE a.customer_state WHEN 'IL' THEN 'chicago' WHEN 'IN' THEN 'gary|arlington' WHEN 'TX' THEN 'concord' END)
), chosen AS (
    SELECT c_mktsegment, c_custkey, o_orderdate::DATE AS order_date,
           o_orderkey IN (SELECT l_orderkey FROM lineitem) AS has_lines,
           TRY_CAST(o_totalprice::VARCHAR AS DECIMAL(28, 2)) AS price,
           row_number() OVER (PARTITION BY c_custkey ORDER BY price DESC NULLS LAST) AS place
    FROM orders
    JOIN customer ON c_custkey = o_custkey
    WHERE c_mktsegment || '/' || o_orderpriority IN ('BUILDING/2-HIGH', 'MACHINERY/1-URGENT')
), spending AS (
    SELECT c_mktsegment, sum(price) FILTER (place <= 3) AS spent,
           row_number() OVER (PARTITION BY c_mktsegment ORDER BY max(order_date) DESC NULLS LAST, c_custkey) AS recency
    FROM chosen GROUP BY c_mktsegment, c_custkey HAVING bool_or(has_lines)
)
SELECT 'second_region' AS run_name, 'impacted_customers_report' AS report, count(*) AS row_count, 7 AS column_count,
       sum(miles) AS control_total
FROM regional
UNION ALL
SELECT 'building_high', 'urgent_orders_report', count(*), 13, sum(spent)::DOUBLE
FROM spending WHERE c_mktsegment = 'BUILDING'
UNION ALL
SELECT 'machinery_latest', 'urgent_orders_report', count(*), 13, sum(spent)::DOUBLE
FROM spending WHERE c_mktsegment = 'MACHINERY' AND recency <= 25
