WITH paused AS (
    SELECT *, event_timestamp > lag(event_timestamp) OVER (PARTITION BY user_id ORDER BY event_timestamp)
                                + INTERVAL 30 MINUTES AS after_pause
    FROM (SELECT DISTINCT user_id, event_id, event_timestamp FROM website_activity)
    WHERE user_id IS NOT NULL AND event_timestamp IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY user_id ORDER BY event_timestamp) AS visit FROM paused
)
SELECT user_id, min(event_timestamp) AS visit_start, max(event_timestamp) AS visit_end, count(*) AS events
FROM numbered
GROUP BY user_id, visit
