-- The lines of those orders, numbered per customer from the dearest.
SELECT c_custkey, l_orderkey, l_partkey, l_quantity,
       TRY_CAST(l_extendedprice::VARCHAR AS DECIMAL(28, 2)) AS line_price,
       row_number() OVER (PARTITION BY c_custkey
           ORDER BY line_price DESC NULLS LAST, l_orderkey, l_linenumber, l_partkey, l_quantity) AS line_place
FROM urgent_orders
JOIN lineitem ON l_orderkey = o_orderkey
