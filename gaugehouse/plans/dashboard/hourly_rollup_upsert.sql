SELECT date_trunc('hour', event_timestamp) AS hour_start, app_id, model_name AS model,
       count(*) AS events, count(latency_ms) AS latency_count,
       coalesce(sum(latency_ms), 0)::BIGINT AS latency_sum,
       coalesce(sum(prompt_tokens), 0)::BIGINT AS prompt_tokens,
       coalesce(sum(completion_tokens), 0)::BIGINT AS completion_tokens,
       count(*) FILTER (is_anomaly_simulated) AS anomaly_count,
       count(*) FILTER (pii_detected) AS pii_detection_count,
       count(*) FILTER (content_policy_violated) AS policy_violation_count
FROM $flattened_events
GROUP BY ALL
