SELECT DISTINCT * EXCLUDE (is_malformed) FROM parse_events WHERE event_timestamp IS NOT NULL AND NOT is_malformed
