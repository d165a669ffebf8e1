SELECT session_date, count(session_id) AS total_unique_sessions,
       round(avg(length_in_sec))::BIGINT AS avg_session_length_in_sec,
       round(avg(searches_per_recipe_view))::BIGINT AS avg_searches_per_recipe_view
FROM session_metrics
WHERE session_date IS NOT NULL
GROUP BY session_date
