SELECT date_trunc('hour', event_timestamp) AS hour_start, count(*) AS row_count,
       count(DISTINCT event_id) AS distinct_ids
FROM (
    SELECT event_id, event_timestamp
    FROM telemetry_events
    WHERE event_timestamp::DATE IS DISTINCT FROM DATE '2026-01-05'
    UNION ALL
    SELECT event_id, event_timestamp
    FROM $nested_messages
    WHERE event_timestamp::DATE = DATE '2026-01-05'
)
GROUP BY ALL
