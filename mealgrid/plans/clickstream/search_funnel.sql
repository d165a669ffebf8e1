WITH starts AS (
    SELECT session_id, min(event_date) AS session_date,
           min(event_timestamp) FILTER (event_type = 'search') AS searched_at
    FROM event_fields WHERE session_id IS NOT NULL AND event_timestamp IS NOT NULL GROUP BY session_id
), waits AS (
    SELECT *, (SELECT min(epoch_us(event_timestamp) - epoch_us(searched_at)) FROM event_fields e
               WHERE e.session_id = s.session_id AND event_type = 'view_recipe'
                   AND event_timestamp > searched_at) AS micros
    FROM starts s
)
SELECT session_date, count(*) AS sessions, count(searched_at) AS searched, count(micros) AS converted,
       converted / nullif(searched, 0) AS conversion_rate, median(micros) / 1e6 AS median_seconds
FROM waits
GROUP BY session_date
