-- The stored events with their struct fields as columns.
SELECT event_id, app_id, environment, timestamp,
       model_metadata.*, guardrail_flags.*, user_context.*,
       event_timestamp, ingested_at, year, month, day, hour
FROM telemetry_events
