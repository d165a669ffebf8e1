SELECT event_id, session_id, user_id, event_timestamp, event_date, event_type, page_type, recipe_id, is_malformed
FROM event_fields
