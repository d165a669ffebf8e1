SELECT supplier_id,
       row_number() OVER (PARTITION BY supplier_id ORDER BY count(DISTINCT customer_id) DESC, tag)::INTEGER AS tag_rank,
       tag, count(DISTINCT customer_id) AS customers
FROM served_addresses
JOIN customer_tags USING (customer_id)
WHERE closeness = 1
GROUP BY supplier_id, tag
QUALIFY tag_rank <= 5
