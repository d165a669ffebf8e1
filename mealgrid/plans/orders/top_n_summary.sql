WITH ranked AS (
    SELECT *, TRY_CAST(o_totalprice::VARCHAR AS DECIMAL(28, 2)) AS price,
           row_number() OVER (PARTITION BY c_custkey, o_orderpriority ORDER BY price DESC NULLS LAST, o_orderkey)
               AS place
    FROM orders JOIN customer ON c_custkey = o_custkey
)
SELECT c_custkey, o_orderpriority, c_mktsegment, count(*) AS order_count, max(o_orderdate)::DATE AS last_order_date,
       string_agg(o_orderkey, ', ' ORDER BY o_orderkey) FILTER (place <= 3) AS order_numbers,
       (sum(price) FILTER (place <= 3))::DOUBLE AS total_spent
FROM ranked
GROUP BY c_custkey, o_orderpriority, c_mktsegment
