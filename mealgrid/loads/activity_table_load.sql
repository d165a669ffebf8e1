WITH checked AS (
    SELECT *, CASE WHEN event_timestamp IS NULL THEN 'no_timestamp' WHEN session_id IS NULL THEN 'no_session'
                   WHEN is_malformed THEN 'bad_payload' END AS flaw,
           row_number() OVER (PARTITION BY event_id, flaw ORDER BY loaded_at, event_timestamp) AS delivery
    FROM event_fields
)
SELECT event_date, coalesce(flaw, CASE WHEN delivery = 1 THEN 'loaded' ELSE 'repeated' END) AS outcome,
       count(*) AS row_count
FROM checked
GROUP BY ALL
