-- The distinct payloads that are one JSON object in which no object repeats a key.
SELECT event_details
FROM (SELECT DISTINCT CASE WHEN json_valid(event_details) THEN event_details END AS event_details FROM website_activity)
WHERE json_type(event_details) = 'OBJECT'
  AND (SELECT count(*) = count(DISTINCT (parent, key)) FROM json_tree(event_details))
