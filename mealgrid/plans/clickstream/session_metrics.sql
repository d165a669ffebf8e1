SELECT session_id, min(event_timestamp) AS session_start, max(event_timestamp) AS session_end,
       session_start::DATE AS session_date, date_diff('second', session_start, session_end) AS length_in_sec,
       count(*) AS events, count(*) FILTER (event_type = 'search') AS searches,
       count(*) FILTER (event_type = 'view_recipe') AS recipe_views,
       round(searches / nullif(recipe_views, 0))::BIGINT AS searches_per_recipe_view
FROM event_fields
GROUP BY session_id
