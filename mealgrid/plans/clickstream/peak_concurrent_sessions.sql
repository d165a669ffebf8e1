WITH spans AS (
    SELECT * FROM session_metrics WHERE session_id IS NOT NULL AND session_start IS NOT NULL
), instants AS (
    SELECT DISTINCT unnest([session_start, session_start::DATE::TIMESTAMP, session_end::DATE::TIMESTAMP]) AS instant
    FROM spans
)
SELECT instant::DATE AS activity_date, count(*) AS peak_sessions, instant AS peak_at
FROM instants
JOIN spans ON instant BETWEEN session_start AND session_end
GROUP BY instant
QUALIFY row_number() OVER (PARTITION BY activity_date ORDER BY peak_sessions DESC, instant) = 1
