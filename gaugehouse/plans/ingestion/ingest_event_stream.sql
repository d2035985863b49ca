SELECT event_id, app_id, environment, sent_time AS timestamp, model_name, provider, prompt_tokens,
       completion_tokens, latency_ms, is_anomaly_simulated, pii_detected, content_policy_violated,
       org_unit, region, event_timestamp,
       year(event_timestamp)::INT AS year, month(event_timestamp)::INT AS month,
       day(event_timestamp)::INT AS day, hour(event_timestamp)::INT AS hour
FROM $nested_messages
WHERE event_id IS NOT NULL
