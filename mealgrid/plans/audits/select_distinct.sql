SELECT event_details FROM website_activity GROUP BY event_details
