SELECT 'nearest_supplier_report' AS report, count(*) AS row_count, 7 AS column_count FROM nearest_supplier_report
UNION ALL SELECT 'recipe_suggestion_report', count(*), 7 FROM recipe_suggestion_report
UNION ALL SELECT 'impacted_customers_report', count(*), 6 FROM impacted_customers_report
UNION ALL SELECT 'daily_session_report', count(*), 5 FROM daily_session_report
UNION ALL SELECT 'urgent_orders_report', count(*), 13 FROM urgent_orders_report
