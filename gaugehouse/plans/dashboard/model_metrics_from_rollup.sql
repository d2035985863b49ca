-- The rollup must give what the events themselves give.
SELECT window_name, model_name AS model, count(*) AS request_count,
       coalesce(avg(latency_ms), 0) AS avg_latency_ms,
       coalesce(sum(prompt_tokens), 0)::BIGINT AS prompt_tokens,
       coalesce(sum(completion_tokens), 0)::BIGINT AS completion_tokens,
       count(*) FILTER (is_anomaly_simulated) AS anomaly_count,
       count(*) FILTER (pii_detected) AS pii_detection_count,
       count(*) FILTER (content_policy_violated) AS policy_violation_count
FROM $windowed_events
WHERE model_name IS NOT NULL
GROUP BY ALL
HAVING count(*) >= 10
