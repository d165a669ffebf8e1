WITH actual AS (
    SELECT customer_id, first_name, last_name, email, supplier_id, supplier_name, tenths / 10
    FROM address_merge a
    JOIN customer_data USING (customer_id)
    JOIN city_list c ON c.city_name = upper(trim(a.customer_city, ' ')) AND c.state_abbr = upper(trim(a.customer_state, ' '))
    LEFT JOIN supplier_distances d ON d.city_id = c.city_id AND closeness = 1
), sides AS (
    SELECT 'expected' AS side, * FROM nearest_supplier_report
    UNION ALL SELECT 'actual', * FROM actual
    UNION ALL SELECT 'lost', * FROM (FROM nearest_supplier_report EXCEPT ALL FROM actual)
    UNION ALL SELECT 'gained', * FROM (FROM actual EXCEPT ALL FROM nearest_supplier_report)
), one_sided AS (
    SELECT DISTINCT customer_id, name
    FROM (SELECT customer_id, COLUMNS(* EXCLUDE (customer_id))::VARCHAR FROM sides WHERE side IN ('expected', 'actual'))
    UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE (customer_id, side))))
    GROUP BY customer_id, name, value HAVING count(DISTINCT side) = 1
), counts AS (
    SELECT customer_id, count(*) FILTER (side = 'expected') AS expected_rows, count(*) FILTER (side = 'actual') AS actual_rows,
           count(*) FILTER (side = 'lost') AS lost_rows, count(*) FILTER (side = 'gained') AS gained_rows
    FROM sides GROUP BY customer_id
)
SELECT customer_id, CASE WHEN actual_rows = 0 THEN 'missing' WHEN expected_rows = 0 THEN 'added' ELSE 'changed' END AS status,
       expected_rows, actual_rows, lost_rows, gained_rows,
       ARRAY(SELECT name FROM one_sided o WHERE o.customer_id = c.customer_id AND expected_rows * actual_rows > 0 ORDER BY name)
           AS changed_columns
FROM counts c
WHERE lost_rows + gained_rows > 0
