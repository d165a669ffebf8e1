WITH dated AS (
    SELECT event_details, event_timestamp::DATE AS event_date, count(*) OVER (PARTITION BY event_date) AS day_rows
    FROM website_activity WHERE event_timestamp IS NOT NULL
)
SELECT event_date, json_key, value_type, count(*) AS row_count, count(*) / max(day_rows) AS share
FROM dated
JOIN payload_members USING (event_details)
GROUP BY ALL
