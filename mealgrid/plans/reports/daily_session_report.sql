WITH mentions AS (
    SELECT event_date, recipe_id, count(*) AS n FROM event_fields WHERE recipe_id IS NOT NULL GROUP BY ALL
)
SELECT r.*, first(recipe_id ORDER BY n DESC, recipe_id) AS most_viewed_recipe_id
FROM daily_session_rollup r
JOIN mentions ON event_date = session_date
GROUP BY ALL
