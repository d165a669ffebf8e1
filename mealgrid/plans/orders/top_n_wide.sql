WITH parts AS (
    SELECT c_custkey, l_partkey, sum(l_quantity) AS quantity, sum(line_price)::DOUBLE AS spent
    FROM urgent_lines WHERE l_partkey IS NOT NULL GROUP BY ALL
), ranked AS (
    SELECT c_custkey, list(parts ORDER BY spent DESC NULLS LAST, l_partkey) AS p FROM parts GROUP BY c_custkey
)
SELECT c_custkey,
       p[1].l_partkey AS part_1_key, p[1].quantity AS part_1_quantity, p[1].spent AS part_1_total_spent,
       p[2].l_partkey AS part_2_key, p[2].quantity AS part_2_quantity, p[2].spent AS part_2_total_spent,
       p[3].l_partkey AS part_3_key, p[3].quantity AS part_3_quantity, p[3].spent AS part_3_total_spent
FROM ranked
