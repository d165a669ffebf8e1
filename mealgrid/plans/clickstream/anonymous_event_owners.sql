SELECT a.session_id, a.event_id, a.event_timestamp, known.user_id, known.event_timestamp AS seen_at
FROM website_activity a
LEFT JOIN website_activity known ON known.session_id = a.session_id AND known.user_id IS NOT NULL
    AND known.event_timestamp BETWEEN a.event_timestamp AND a.event_timestamp + INTERVAL 30 MINUTES
WHERE a.user_id IS NULL AND a.session_id IS NOT NULL AND a.event_timestamp IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY a.session_id, a.event_id, a.event_timestamp ORDER BY seen_at, known.user_id) = 1
