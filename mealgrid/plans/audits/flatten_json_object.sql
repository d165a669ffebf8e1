-- The spelling of value_json is free; to compare it, keys are sorted and whole numbers lose their fraction.
SELECT event_id, json_key, value_type,
       CASE WHEN value_type = 'string' THEN json_value ->> '$' END AS string_value,
       regexp_replace(json_normalize(json_value)::VARCHAR, '^(-?\d+)\.0$', '\1') AS value_json
FROM website_activity
JOIN payload_members USING (event_details)
