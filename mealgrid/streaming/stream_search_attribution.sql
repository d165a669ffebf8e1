SELECT v.session_id, v.event_id AS view_event_id, v.event_timestamp AS view_time,
       s.event_id AS search_event_id, s.event_timestamp AS search_time
FROM event_fields v
LEFT JOIN event_fields s ON s.session_id = v.session_id AND s.event_type = 'search'
                        AND s.event_timestamp BETWEEN v.event_timestamp - INTERVAL 10 MINUTES AND v.event_timestamp
WHERE v.event_type = 'view_recipe' AND v.session_id IS NOT NULL AND v.event_timestamp IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY v.session_id, view_event_id, view_time ORDER BY search_time DESC, search_event_id DESC) = 1
