WITH active AS (
    SELECT DISTINCT user_id, event_timestamp::DATE AS seen FROM website_activity WHERE user_id IS NOT NULL
)
SELECT activity_date, count(DISTINCT user_id) FILTER (seen = activity_date) AS users_1d,
       count(DISTINCT user_id) FILTER (seen > activity_date - 7) AS users_7d, count(DISTINCT user_id) AS users_28d
FROM (SELECT DISTINCT seen AS activity_date FROM active)
JOIN active ON seen BETWEEN activity_date - 27 AND activity_date
GROUP BY activity_date
