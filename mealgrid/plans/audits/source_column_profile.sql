-- A cell is its column's name, its type and its value as JSON.
WITH cells (table_name, cell) AS (
    SELECT 'us_cities', unnest([*COLUMNS(*)]) FROM (SELECT [alias(COLUMNS(*)), typeof(COLUMNS(*)), to_json(COLUMNS(*))::VARCHAR] FROM us_cities)
    UNION ALL SELECT 'customer_data', unnest([*COLUMNS(*)]) FROM (SELECT [alias(COLUMNS(*)), typeof(COLUMNS(*)), to_json(COLUMNS(*))::VARCHAR] FROM customer_data)
    UNION ALL SELECT 'customer_address', unnest([*COLUMNS(*)]) FROM (SELECT [alias(COLUMNS(*)), typeof(COLUMNS(*)), to_json(COLUMNS(*))::VARCHAR] FROM customer_address)
    UNION ALL SELECT 'supplier_info', unnest([*COLUMNS(*)]) FROM (SELECT [alias(COLUMNS(*)), typeof(COLUMNS(*)), to_json(COLUMNS(*))::VARCHAR] FROM supplier_info)
    UNION ALL SELECT 'customer_survey', unnest([*COLUMNS(*)]) FROM (SELECT [alias(COLUMNS(*)), typeof(COLUMNS(*)), to_json(COLUMNS(*))::VARCHAR] FROM customer_survey)
    UNION ALL SELECT 'recipe_tags', unnest([*COLUMNS(*)]) FROM (SELECT [alias(COLUMNS(*)), typeof(COLUMNS(*)), to_json(COLUMNS(*))::VARCHAR] FROM recipe_tags)
    UNION ALL SELECT 'recipe', unnest([*COLUMNS(*)]) FROM (SELECT [alias(COLUMNS(*)), typeof(COLUMNS(*)), to_json(COLUMNS(*))::VARCHAR] FROM recipe)
    UNION ALL SELECT 'website_activity', unnest([*COLUMNS(*)]) FROM (SELECT [alias(COLUMNS(*)), typeof(COLUMNS(*)), to_json(COLUMNS(*))::VARCHAR] FROM website_activity)
    UNION ALL SELECT 'customer', unnest([*COLUMNS(*)]) FROM (SELECT [alias(COLUMNS(*)), typeof(COLUMNS(*)), to_json(COLUMNS(*))::VARCHAR] FROM customer)
    UNION ALL SELECT 'orders', unnest([*COLUMNS(*)]) FROM (SELECT [alias(COLUMNS(*)), typeof(COLUMNS(*)), to_json(COLUMNS(*))::VARCHAR] FROM orders)
    UNION ALL SELECT 'lineitem', unnest([*COLUMNS(*)]) FROM (SELECT [alias(COLUMNS(*)), typeof(COLUMNS(*)), to_json(COLUMNS(*))::VARCHAR] FROM lineitem)
), counted AS (
    SELECT table_name, cell[1] AS column_name, CASE cell[3] WHEN '-0.0' THEN '0.0' ELSE cell[3] END AS value,
           upper(trim(CASE cell[2] WHEN 'VARCHAR' THEN cell[3] END ->> '$', ' ')) AS cleaned, count(*) AS n
    FROM cells GROUP BY ALL
)
SELECT table_name, column_name, coalesce(sum(n), 0)::BIGINT AS row_count,
       coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT AS null_rows, count(value) AS distinct_values,
       coalesce(max(n) FILTER (value IS NOT NULL), 0) AS top_value_rows,
       CASE data_type WHEN 'VARCHAR' THEN coalesce(sum(n) FILTER (cleaned = ''), 0) END::BIGINT AS blank_rows,
       CASE data_type WHEN 'VARCHAR' THEN count(DISTINCT cleaned) END AS cleaned_values
FROM information_schema.columns
LEFT JOIN counted USING (table_name, column_name)
WHERE table_name IN ('us_cities', 'customer_data', 'customer_address', 'supplier_info', 'customer_survey', 'recipe_tags',
                     'recipe', 'website_activity', 'customer', 'orders', 'lineitem')
GROUP BY table_name, column_name, data_type
