-- Every row of the event log with its date and payload fields.
SELECT w.*, event_timestamp::DATE AS event_date,
       trim(p.event_details ->> '$.event', '*') AS event_type,
       trim(p.event_details ->> '$.page', '*') AS page_type,
       trim(p.event_details ->> '$.recipe_id', '*') AS recipe_id,
       p.event_details IS NULL AS is_malformed
FROM website_activity w
LEFT JOIN usable_payloads p ON p.event_details = w.event_details
