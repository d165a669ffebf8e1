WITH daily AS (
    SELECT event_date AS view_date, recipe_id, count(DISTINCT session_id) AS sessions
    FROM viewed_recipes WHERE event_date IS NOT NULL GROUP BY ALL
), compared AS (
    SELECT *, (SELECT coalesce(sum(sessions), 0)::BIGINT FROM daily p
               WHERE p.recipe_id = d.recipe_id AND d.view_date - p.view_date BETWEEN 1 AND 7) AS prior_sessions
    FROM daily d
)
SELECT view_date,
       row_number() OVER (PARTITION BY view_date ORDER BY prior_sessions - 7 * sessions, recipe_id)::INTEGER
           AS trend_rank,
       recipe_id, sessions, prior_sessions, (7 * sessions - prior_sessions) / 7 AS rise
FROM compared
WHERE 7 * sessions > prior_sessions
QUALIFY trend_rank <= 10
