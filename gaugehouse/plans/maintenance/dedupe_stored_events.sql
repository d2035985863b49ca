SELECT event_id, ingested_at, event_timestamp, app_id, latency_ms, count(*) OVER id AS copies
FROM $flattened_events
WINDOW id AS (PARTITION BY event_id)
QUALIFY row_number() OVER (id ORDER BY ingested_at, event_timestamp, app_id, latency_ms) = 1
