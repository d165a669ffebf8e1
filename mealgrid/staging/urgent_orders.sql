-- The urgent orders of automobile customers, numbered per customer from the dearest.
SELECT c_custkey, o_orderkey, o_orderdate::DATE AS order_date,
       TRY_CAST(o_totalprice::VARCHAR AS DECIMAL(28, 2)) AS price,
       row_number() OVER (PARTITION BY c_custkey ORDER BY price DESC NULLS LAST, o_orderkey) AS place
FROM orders
JOIN customer ON c_custkey = o_custkey
WHERE c_mktsegment = 'AUTOMOBILE' AND o_orderpriority = '1-URGENT'
