SELECT c_custkey, count(*) AS line_count,
       (SELECT sum(price)::DOUBLE FROM urgent_orders o WHERE o.c_custkey = l.c_custkey AND place <= 3) AS report_total,
       CASE WHEN count(*) >= 3 THEN (sum(line_price) FILTER (line_place <= 3))::DOUBLE END AS alternative_total,
       CASE WHEN line_count < 3 THEN 'missing'
            WHEN alternative_total IS NOT DISTINCT FROM
                 (SELECT sum(price)::DOUBLE FROM urgent_orders o WHERE o.c_custkey = l.c_custkey AND place <= 3)
            THEN 'equal' ELSE 'different' END AS status
FROM urgent_lines l
GROUP BY c_custkey
