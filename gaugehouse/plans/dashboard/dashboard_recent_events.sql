SELECT row_number() OVER (
           ORDER BY event_timestamp DESC NULLS LAST, event_id, app_id, model_name, provider,
                    latency_ms, prompt_tokens, completion_tokens, is_anomaly_simulated,
                    pii_detected, content_policy_violated
       )::INT AS row_no,
       event_id, event_timestamp, app_id, model_name AS model, provider, latency_ms,
       prompt_tokens, completion_tokens, is_anomaly_simulated AS anomaly, pii_detected,
       content_policy_violated AS policy_violation
FROM $flattened_events
QUALIFY row_no <= 100
