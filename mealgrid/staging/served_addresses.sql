-- Every located address with every located supplier.
SELECT a.address_id, a.customer_id, d.*
FROM address_cities a
JOIN supplier_distances d ON d.city_id = a.city_id AND d.tenths IS NOT NULL
