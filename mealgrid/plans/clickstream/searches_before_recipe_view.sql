WITH steps AS (
    SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY event_timestamp, event_id, event_type) AS step
    FROM (SELECT DISTINCT session_id, event_timestamp, event_id, event_type FROM event_fields)
    WHERE session_id IS NOT NULL AND event_timestamp IS NOT NULL AND event_type IN ('search', 'view_recipe')
), gaps AS (
    SELECT event_timestamp, step - lag(step, 1, 0) OVER (PARTITION BY session_id ORDER BY step) - 1 AS searches
    FROM steps WHERE event_type = 'view_recipe'
)
SELECT event_timestamp::DATE AS view_date, count(*) AS recipe_views, count(*) FILTER (searches = 0) AS direct_views,
       max(searches) AS max_searches, avg(searches) AS avg_searches
FROM gaps
GROUP BY 1
