SELECT s.supplier_id, s.supplier_name, count(address_id) AS addresses, count(DISTINCT customer_id) AS customers,
       avg(tenths) / 10 AS avg_miles, max(tenths) / 10 AS max_miles
FROM supplier_info s
LEFT JOIN served_addresses a ON a.supplier_id = s.supplier_id AND closeness = 1
GROUP BY ALL
