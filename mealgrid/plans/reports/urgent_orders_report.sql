WITH of_orders AS (
    SELECT c_custkey, max(order_date) AS last_order_date,
           string_agg(o_orderkey, ', ' ORDER BY o_orderkey) FILTER (place <= 3) AS order_numbers,
           (sum(price) FILTER (place <= 3))::DOUBLE AS total_spent
    FROM urgent_orders
    GROUP BY c_custkey
), of_lines AS (
    SELECT c_custkey, list(l ORDER BY line_place) AS ranked FROM urgent_lines l GROUP BY c_custkey
)
SELECT of_orders.*,
       ranked[1].l_orderkey AS part_1_key, ranked[1].l_quantity AS part_1_quantity,
       ranked[1].line_price::DOUBLE AS part_1_total_spent,
       ranked[2].l_orderkey AS part_2_key, ranked[2].l_quantity AS part_2_quantity,
       ranked[2].line_price::DOUBLE AS part_2_total_spent,
       ranked[3].l_orderkey AS part_3_key, ranked[3].l_quantity AS part_3_quantity,
       ranked[3].line_price::DOUBLE AS part_3_total_spent
FROM of_orders
JOIN of_lines USING (c_custkey)
ORDER BY last_order_date DESC NULLS LAST, c_custkey
LIMIT 100
