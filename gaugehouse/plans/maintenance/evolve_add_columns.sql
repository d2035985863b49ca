SELECT event_id, timestamp FROM telemetry_events
UNION ALL BY NAME
SELECT event_id, timestamp, model_version, gpu_utilization_pct FROM evolved_events
