WITH moves AS (
    SELECT page_type AS from_page, lead(page_type) OVER onward AS to_page,
           epoch_us(lead(event_timestamp) OVER onward) - epoch_us(event_timestamp) AS micros
    FROM (SELECT DISTINCT session_id, event_timestamp, event_id, page_type FROM event_fields)
    WHERE session_id IS NOT NULL AND event_timestamp IS NOT NULL AND page_type IS NOT NULL
    WINDOW onward AS (PARTITION BY session_id ORDER BY event_timestamp, event_id, page_type)
)
SELECT from_page, to_page, count(*) AS transitions, count(*) / sum(count(*)) OVER (PARTITION BY from_page) AS share,
       sum(micros) / 1e6 / count(*) AS avg_seconds
FROM moves
GROUP BY from_page, to_page
