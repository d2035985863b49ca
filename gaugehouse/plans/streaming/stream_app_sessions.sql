WITH pauses AS (
    SELECT app_id, event_timestamp,
           epoch_us(event_timestamp)
           - lag(epoch_us(event_timestamp)) OVER (PARTITION BY app_id ORDER BY event_timestamp)
               AS pause
    FROM $nested_messages
    WHERE app_id IS NOT NULL AND event_timestamp IS NOT NULL
), numbered AS (
    SELECT *,
           count(*) FILTER (pause > 1800e6) OVER (PARTITION BY app_id ORDER BY event_timestamp)
               AS session_no
    FROM pauses
)
SELECT app_id, min(event_timestamp) AS session_start, max(event_timestamp) AS session_end,
       count(*) AS request_count, max(pause) FILTER (pause > 1800e6) / 1e6 AS silence_seconds
FROM numbered
GROUP BY app_id, session_no
