WITH early AS (
    SELECT * FROM event_fields WHERE loaded_at < (SELECT max(loaded_at)::DATE FROM website_activity)
), early_sessions AS (
    SELECT session_id, min(event_date) AS day,
           date_diff('second', min(event_timestamp), max(event_timestamp)) AS seconds,
           round(count(*) FILTER (event_type = 'search') / nullif(count(*) FILTER (event_type = 'view_recipe'), 0))
               AS ratio
    FROM early GROUP BY session_id
), early_report AS (
    SELECT day, count(session_id) AS sessions, round(avg(seconds)) AS seconds, round(avg(ratio)) AS ratio,
           (SELECT recipe_id FROM early WHERE event_date = day AND recipe_id IS NOT NULL
            GROUP BY recipe_id ORDER BY count(*) DESC, recipe_id LIMIT 1) AS top_recipe
    FROM early_sessions GROUP BY day
)
SELECT r.*,
       CASE WHEN top_recipe IS NULL THEN 'inserted'
            WHEN sessions = total_unique_sessions AND seconds = avg_session_length_in_sec
                 AND ratio IS NOT DISTINCT FROM avg_searches_per_recipe_view AND top_recipe = most_viewed_recipe_id
            THEN 'unchanged' ELSE 'updated' END AS merge_action
FROM daily_session_report r
LEFT JOIN early_report ON day = session_date
