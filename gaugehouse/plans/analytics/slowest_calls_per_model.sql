SELECT model,
       row_number() OVER (
           PARTITION BY model ORDER BY latency_ms DESC, event_id, event_timestamp, app_id
       )::INT AS row_no,
       event_id, event_timestamp, app_id, latency_ms
FROM (
    SELECT DISTINCT model_name AS model, event_id, event_timestamp, app_id, latency_ms
    FROM $flattened_events
    WHERE model_name IS NOT NULL AND latency_ms IS NOT NULL
)
QUALIFY row_no <= 10
