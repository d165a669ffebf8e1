WITH weeks AS (
    SELECT user_id, date_trunc('week', event_timestamp)::DATE AS week,
           min(week) OVER (PARTITION BY user_id) AS cohort_week
    FROM website_activity WHERE user_id IS NOT NULL AND event_timestamp IS NOT NULL
), cohorts AS (
    SELECT cohort_week, count(DISTINCT user_id) AS cohort_users FROM weeks GROUP BY cohort_week
)
SELECT cohort_week, ((week - cohort_week) // 7)::INTEGER AS weeks_later, count(DISTINCT user_id) AS active_users,
       cohort_users, active_users / cohort_users AS retention
FROM weeks
JOIN cohorts USING (cohort_week)
GROUP BY cohort_week, week, cohort_users
