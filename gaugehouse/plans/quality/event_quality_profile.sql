SELECT app_id, count(*) AS row_count,
       count(*) FILTER (event_id = '') AS empty_id,
       count(*) FILTER (event_timestamp IS NULL) AS no_event_time,
       count(*) FILTER (event_timestamp < ingested_at - INTERVAL 1 HOUR) AS late_time,
       count(*) FILTER (event_timestamp > ingested_at + INTERVAL 5 MINUTE) AS future_time,
       count(*) FILTER (model_name IS NULL) AS no_model,
       count(*) FILTER (latency_ms IS NULL) AS no_latency,
       count(*) FILTER (latency_ms < 0 OR prompt_tokens < 0 OR completion_tokens < 0)
           AS negative_number,
       count(*) FILTER (pii_detected IS NULL OR content_policy_violated IS NULL) AS no_guardrails
FROM $flattened_events
GROUP BY app_id
