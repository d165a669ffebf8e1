WITH fallbacks AS (
    SELECT own.site_id AS failed_city_id, other.supplier_id AS fallback_supplier_id, other.tenths - own.tenths AS extra
    FROM served_addresses own
    LEFT JOIN served_addresses other ON other.address_id = own.address_id AND other.site_id <> own.site_id
    WHERE own.closeness = 1
    QUALIFY row_number() OVER (PARTITION BY own.address_id ORDER BY other.closeness) = 1
)
SELECT failed_city_id, fallback_supplier_id, count(*) AS addresses,
       sum(extra) / 10 AS total_extra_miles, max(extra) / 10 AS max_extra_miles
FROM fallbacks
GROUP BY ALL
