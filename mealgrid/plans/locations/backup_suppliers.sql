SELECT address_id, closeness AS supplier_rank, supplier_id, tenths / 10 AS miles
FROM served_addresses WHERE closeness <= 3
