SELECT s.supplier_id, count(address_id) AS addresses, count(DISTINCT customer_id) AS customers,
       (SELECT count(*) FROM supplier_distances d JOIN supplier_cities rival USING (city_id)
        WHERE d.supplier_id = s.supplier_id AND rival.supplier_id <> s.supplier_id
            AND d.tenths <= 500) AS other_suppliers
FROM supplier_cities s
LEFT JOIN served_addresses a ON a.supplier_id = s.supplier_id AND a.tenths <= 500
WHERE s.is_located
GROUP BY s.supplier_id
