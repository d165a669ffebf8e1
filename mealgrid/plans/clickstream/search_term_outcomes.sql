WITH steps AS (
    SELECT DISTINCT session_id, event_timestamp, event_id, event_type,
           lower(trim(trim(CASE WHEN NOT is_malformed THEN event_details END ->> '$.query', '*'), ' ')) AS term
    FROM event_fields
    WHERE session_id IS NOT NULL AND event_timestamp IS NOT NULL AND event_type IN ('search', 'view_recipe')
), followed AS (
    SELECT *, CASE WHEN lead(event_timestamp) OVER onward <= event_timestamp + INTERVAL 30 MINUTE
                   THEN lead(event_type) OVER onward END AS outcome
    FROM steps
    WINDOW onward AS (PARTITION BY session_id ORDER BY event_timestamp, event_id, event_type, term NULLS FIRST)
)
SELECT term, count(*) AS searches, count(*) FILTER (outcome = 'view_recipe') AS led_to_view,
       count(*) FILTER (outcome = 'search') AS searched_again, count(*) - count(outcome) AS abandoned,
       led_to_view / searches AS view_rate
FROM followed
WHERE event_type = 'search'
GROUP BY term
