WITH baselines AS (
    SELECT model_name,
           list(latency_ms ORDER BY latency_ms)[ceil(0.99 * count(*))::BIGINT] AS baseline_p99_ms
    FROM $flattened_events
    WHERE NOT is_anomaly_simulated AND latency_ms >= 0
    GROUP BY model_name
    HAVING count(*) >= 10
)
SELECT partition_id, msg_offset, event_id, app_id, model_name AS model, latency_ms, baseline_p99_ms
FROM $nested_messages
JOIN baselines USING (model_name)
WHERE event_id IS NOT NULL AND latency_ms > baseline_p99_ms
