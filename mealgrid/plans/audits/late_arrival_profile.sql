WITH arrivals AS (
    SELECT event_id, event_timestamp AS happened, min(loaded_at) AS arrived, count(*) AS n
    FROM website_activity WHERE event_timestamp IS NOT NULL GROUP BY ALL
)
SELECT happened::DATE AS event_date, count(*) AS events, (sum(n) - count(*))::BIGINT AS repeated_rows,
       count(*) FILTER (arrived::DATE > happened::DATE) AS after_midnight,
       count(*) FILTER (happened > arrived) AS ahead_of_clock,
       max(date_diff('second', happened, arrived)) AS max_delay_seconds
FROM arrivals
GROUP BY 1
